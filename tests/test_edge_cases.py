"""Odd feeds: each is a small edit of the test count. All content is made up."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from feeds import SNAPSHOT_1, SNAPSHOT_2, archive_rows, feed_zip, inputs, zip_bytes
from tallyroom.operators import flatten as FL
from tallyroom.plans.feed import FeedRun


def run_of(spark, blobs, area_word="district", **kw):
    return FeedRun(spark, inputs(spark, archive_rows(blobs), area_word=area_word, **kw))


def reasons(run):
    return [r.reason for r in run.verdicts.orderBy("path").collect()]


def test_wards(spark):
    xml = SNAPSHOT_1.replace("<districts>", "<wards>").replace("</districts>", "</wards>") \
        .replace("<district ", "<ward ").replace("</district>", "</ward>")
    run = run_of(spark, [feed_zip(xml)], area_word="ward")
    rows = FL.areas_named(run.accepted, "ward").orderBy("position").collect()
    assert [(r.ward_id, r.ward) for r in rows] == [(1, "Northfield"), (2, "Southvale")]
    assert run.booths.count() == 3


def test_namespaces_prefixes_and_wrappers(spark):
    plain = run_of(spark, [feed_zip(SNAPSHOT_1)])
    default_ns = SNAPSHOT_1.replace("<election>", '<election xmlns="urn:example:feed">', 1)
    prefixed = (SNAPSHOT_1.replace("<", "<ef:").replace("<ef:/", "</ef:")
                .replace("<ef:election>", '<ef:election xmlns:ef="urn:example:feed">', 1))
    wrapped = SNAPSHOT_1.replace("<districts>", "<count><region><districts>") \
        .replace("</districts>", "</districts></region></count>")
    for xml in (default_ns, prefixed, wrapped):
        run = run_of(spark, [feed_zip(xml)])
        assert reasons(run) == [None]
        for name in ("areas", "booths", "candidates", "parties"):
            want = sorted(tuple(r)[2:] for r in getattr(plain, name).collect())
            got = sorted(tuple(r)[2:] for r in getattr(run, name).collect())
            assert got == want, name


def test_stray_areas_ignored(spark):
    xml = SNAPSHOT_1.replace(
        "<districts>",
        '<summary><district number="0" name="All" enrolment="0"/></summary>'
        '<!-- <districts><district number="7" name="Old" enrolment="1"/></districts> -->'
        "<districts>")
    run = run_of(spark, [feed_zip(xml)])
    assert sorted(r.area_id for r in run.areas.collect()) == [1, 2]


@pytest.mark.parametrize("blob,reason", [
    (feed_zip(SNAPSHOT_1[:-40]), "bad_xml"),
    (feed_zip(SNAPSHOT_1)[:-30], "bad_archive"),
    (b"this is not a zip file", "bad_archive"),
    (zip_bytes({"publicresults.xml": SNAPSHOT_1}), "no_member"),
    (zip_bytes({"feed/publicResults.xml": SNAPSHOT_1}), "no_member"),
    (zip_bytes({"publicResults.xml": SNAPSHOT_1.encode("utf-8").replace(b"Hall", b"H\xffll")}),
     "bad_xml"),
    (feed_zip(SNAPSHOT_1.replace("<generationDateTime>2015-01-31T19:00:00</generationDateTime>",
                                 "")), "no_timestamp"),
    (feed_zip(SNAPSHOT_1.replace("<n2cpVotes>45</n2cpVotes>", "<n2cpVotes/>")), "bad_value"),
    (feed_zip(SNAPSHOT_1.replace("<primaryVotes>20</primaryVotes>", "")), "bad_value"),
    (feed_zip(SNAPSHOT_1.replace('booth id="2"', 'booth id="2a"')), "bad_value"),
    (feed_zip(SNAPSHOT_1.replace('enrolment="800"', 'enrolment="99999999999"')), "bad_value"),
    (feed_zip(SNAPSHOT_1.replace('percentRollCounted="21.50"', 'percentRollCounted="n/a"')),
     "bad_value"),
])
def test_rejections(spark, blob, reason):
    run = run_of(spark, [blob])
    assert reasons(run) == [reason]
    assert run.writes.count() == 0


def test_extra_members_are_listed(spark):
    from tallyroom.sources.archives import expand_archives
    blob = zip_bytes({"readme.txt": "notes", "publicResults.xml": SNAPSHOT_1, "a/b.xsd": ""})
    df = expand_archives(inputs(spark, archive_rows([blob, b"junk"])).feed_archives)
    assert sorted((r.member, r.size) for r in df.collect()) == [
        ("a/b.xsd", 0), ("publicResults.xml", len(SNAPSHOT_1.encode())), ("readme.txt", 5)]


def test_first_primary_votes_child_counts(spark):
    xml = SNAPSHOT_1.replace("<primaryVotes>50</primaryVotes>",
                             "<primaryVotes>50</primaryVotes><primaryVotes>999</primaryVotes>")
    run = run_of(spark, [feed_zip(xml)])
    votes = FL.primary_votes(run.accepted).where("position = 1").collect()
    assert [r.votes for r in votes] == [50]


def test_duplicate_booth_candidate_later_listing_wins(spark):
    xml = SNAPSHOT_1.replace(
        '<boothCandidate ballotOrderNumber="4"><primaryVotes>5</primaryVotes></boothCandidate>',
        '<boothCandidate ballotOrderNumber="4"><primaryVotes>5</primaryVotes></boothCandidate>'
        '<boothCandidate ballotOrderNumber="4"><primaryVotes>6</primaryVotes></boothCandidate>')
    run = run_of(spark, [feed_zip(xml)])
    row = run.results.where("area_id = 1 and booth_id = 1 and candidate_id = 4 and vote_type = 1")
    assert [r.votes for r in row.collect()] == [6]
    assert run.writes.count() == 24


def test_duplicate_keys_reported_and_dimension_kept(spark):
    dup = SNAPSHOT_1.replace('<booth id="2" name="School"', '<booth id="1" name="School"')
    run = run_of(spark, [feed_zip(SNAPSHOT_1), feed_zip(dup)])
    errors = run.violations.where(F.col("severity") == "error").collect()
    assert [(r.table_name, r.rule, r.column_name, r.key_text, r.n) for r in errors] == [
        ("booths", "duplicate_key", "area_id,booth_id", "1|1", 2)]
    chosen = {r.path for r in run.dim_booths.collect()}
    assert chosen == {"landing/golden/snap-0000.zip"}
    assert {r.path for r in run.dim_candidates.collect()} == {"landing/golden/snap-0001.zip"}


def test_duplicate_area_names_and_long_text(spark):
    xml = SNAPSHOT_1.replace('name="Southvale"', 'name="NORTHFIELD  "').replace(
        'ballotName="ASH"', 'ballotName="' + "A" * 300 + '"')
    run = run_of(spark, [feed_zip(xml)])
    rows = sorted((r.table_name, r.rule, r.column_name, r.key_text, r.n, r.severity)
                  for r in run.violations.collect())
    assert rows == [("areas", "duplicate_name", "name", "NORTHFIELD", 2, "error"),
                    ("candidates", "too_long", "ballot_name", "1|1", 1, "warning")]


def test_older_snapshot_landing_later_wins(spark):
    run = run_of(spark, [feed_zip(SNAPSHOT_2), feed_zip(SNAPSHOT_1)])
    rows = {(r.area_id, r.booth_id, r.candidate_id, r.vote_type): r.votes
            for r in run.results.collect()}
    assert rows[(1, 1, 1, 1)] == 50
    assert rows[(1, 9, 1, 1)] == 7
    assert rows[(2, 1, 1, 2)] == 30


def test_quotes_and_backslashes_kept(spark):
    xml = SNAPSHOT_1.replace('name="Hall"', 'name="St &quot;Q&quot; Hall \\ Annex"')
    run = run_of(spark, [feed_zip(xml)])
    names = {r.name for r in run.booths.collect()}
    assert 'St "Q" Hall \\ Annex' in names


def test_empty_areas_and_documents(spark):
    no_booths = SNAPSHOT_1.replace(SNAPSHOT_1[SNAPSHOT_1.index("<booths>"):
                                              SNAPSHOT_1.index("</booths>") + 9], "")
    no_areas = "<r><generationDateTime>2031-01-01T00:00:00</generationDateTime></r>"
    run = run_of(spark, [feed_zip(no_booths), feed_zip(no_areas)])
    assert reasons(run) == [None, None]
    assert sorted(r.area_id for r in run.booths.collect()) == [2]
    assert run.areas.count() == 2


@pytest.mark.parametrize("text,value", [
    ("2031-03-01T14:05:13", "2031-03-01 14:05:13"),
    (" 2031-03-01T14:05:13.250+10:00 ", "2031-03-01 14:05:13.250000"),
    ("2031-03-01T14:05:13Z", "2031-03-01 14:05:13"),
    ("01/03/2031 02:05:13 PM", None),
    ("2031-02-30T14:05:13", None),
])
def test_feed_time(spark, text, value):
    xml = SNAPSHOT_1.replace("2015-01-31T19:00:00", text)
    row = run_of(spark, [feed_zip(xml)]).accepted.select("updated_text", "updated").first()
    assert row.updated_text == text
    assert (str(row.updated) if row.updated else None) == value


AREA = '<districts><district number="9" name="Invented" enrolment="1"/></districts>'


@pytest.mark.parametrize("before,after", [
    ("<election>", "<election><note><![CDATA[<!--]]></note>"),
    ("</election>", "<note><![CDATA[-->]]></note></election>"),
    ("<election>", f"<election><note><![CDATA[{AREA}]]></note>"),
    ("<election>", f"<election><?note {AREA}?>"),
    ("<districts>", "<districts note='a /> b > c'>"),
])
def test_markup_inside_other_text_is_no_element(spark, before, after):
    plain = run_of(spark, [feed_zip(SNAPSHOT_1)])
    run = run_of(spark, [feed_zip(SNAPSHOT_1.replace(before, after, 1))])
    assert reasons(run) == [None]
    assert run.documents.select("areas").first() == plain.documents.select("areas").first()


@pytest.mark.parametrize("tail", ["<second/>", "stray text", "&amp;"])
def test_nothing_may_follow_the_root(spark, tail):
    assert reasons(run_of(spark, [feed_zip(SNAPSHOT_1 + tail)])) == ["bad_xml"]


def test_damaged_lzma_archive_is_rejected_alone(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("publicResults.xml", SNAPSHOT_1)
    blob = bytearray(buffer.getvalue())
    at = blob.index(b"publicResults.xml") + len("publicResults.xml")
    blob[at + 4:at + 9] = b"\xff" * 5  # spoils the decoder's properties
    assert reasons(run_of(spark, [bytes(blob), feed_zip(SNAPSHOT_1)])) == ["bad_archive", None]
