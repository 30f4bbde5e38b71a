"""The corpus operators against brute-force versions on small, made-up rows."""

import base64
import math
import os
import random
import re
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyroom.llm import bpe, lines, topk
from tallyroom.llm.common import shared_folder
from tallyroom.llm.decontaminate import drop_contaminated, find_contamination
from tallyroom.llm.language import identify, train
from tallyroom.llm.lines import dedup_lines
from tallyroom.llm.pages import blocks, extract_main_text, main_text
from tallyroom.llm.secrets import labelled_samples, scan, train_model
from tallyroom.llm.similar import similar_documents
from tallyroom.llm.warc import read_archives, write_archives

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, row string, id long, hashes string"


def documents(spark, texts):
    """Rows whose extra columns have the names of working columns."""
    return spark.createDataFrame([(i, t, "r", 7, "h") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, repeated lines, nulls and one very long text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    out = [None, "", "  \n ", "one", "one two", "Ünï çödé\n\nÜNÏ"]
    for _ in range(40):
        out.append("\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(1, 8))))
    base = " ".join(rng.choices(vocabulary, k=120))
    for _ in range(30):
        words = base.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = rng.choice(vocabulary)
        out.append(" ".join(words))
    return [*out, *out[6:12], "A shared line here\nown", "  a SHARED line here \nother\nother", "x y z " * 20_000]


def test_lines_stay_only_in_their_first_document(spark, texts):
    seen, want = {}, {}
    for i, t in enumerate(texts):
        kept = []
        for line in (t or "").split("\n"):
            key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < 10 or seen.setdefault(key, i) == i:
                kept.append(line)
        want[i] = "\n".join(kept)
    got = dedup_lines(documents(spark, texts), batches=5, fan_in=2)
    assert got.columns == ["doc_id", "text", "row", "id", "hashes", "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert dedup_lines(documents(spark, texts).limit(0)).count() == 0


def test_later_batches_read_merged_runs_and_the_last_leaves_none(spark, texts, monkeypatch):
    add, seen = lines.LineRuns.add, []

    def watched(runs, *args):
        before = [len(level) for level in runs.levels]
        out = add(runs, *args)
        seen.append((before, [len(level) for level in runs.levels]))
        return out

    monkeypatch.setattr(lines.LineRuns, "add", watched)
    dedup_lines(documents(spark, texts))
    assert seen == [([], [1]), ([1], [0, 1]), ([0, 1], [1, 1]), ([1, 1], [1, 1])]


def test_benchmark_passages_are_found_wherever_they_lie(spark, texts):
    passage = texts[8].split()
    items = [("long", " ".join(passage[2:25])), ("short", "One, two!"), ("none", None), ("blank", "--"), (None, "one")]
    windows = {}
    for item, text in items[:2]:
        words = re.findall("[a-z0-9]+", text.lower())
        n = min(13, len(words))
        for i in range(len(words) - n + 1):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    want = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hit, names = set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at:at + n])):
                    hit |= set(range(at, at + n))
                    names |= found
        want[i] = (len(words), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(words))
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    assert {r[0]: tuple(r[1:]) for r in find_contamination(docs, benchmark).collect()} == want
    assert any(w[2] == ["short"] for w in want.values())
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[3]}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_documents_that_share_an_id_or_have_none_are_judged_by_their_own_text(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    rows = [(i, text) for i in (None, 1) for text in (passage, f"{passage} end", "clean text", "another clean text", None)]
    benchmark = spark.createDataFrame([("item", passage)], "item_id string, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = [(i, text) for i, text in rows if not (text or "").startswith(passage)]
    assert sorted(map(tuple, drop_contaminated(docs, benchmark).collect()), key=str) == sorted(clean, key=str)
    assert sorted(r.n_hit for r in find_contamination(docs, benchmark).collect()) == [0] * 6 + [15] * 4


@pytest.mark.parametrize("size,per_cent", [(4, 85), (5, 80)])
def test_near_copies_join_as_in_all_pairs(spark, texts, size, per_cent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= per_cent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = similar_documents(documents(spark, texts), words_per_token=size, per_cent=per_cent)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_best_matches_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_TILE", 7)
    monkeypatch.setattr(topk, "QUERY_TILE", 3)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = random.Random(2)
        rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(3)]) for i in range(90)] + [(90, None), (91, [1.0, None, 0.0]), (92, [math.nan] * 3)]
        sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows[:90]]
        want = {(q, rank, i, -down) for q, v in sound if q % 10 == 0 for rank, (down, i) in enumerate(
            sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in sound if i != q)[:5], 1)}
        got = topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
        assert {tuple(r) for r in got.collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_ids_equal_the_reference_encoder_and_decode_back(spark, texts):
    ranks = bpe.read_ranks(RANKS)
    expected = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, " " * 3_000, "<|endoftext|>'s  \r\n\x1c\x85漢字😀½", "ab" * 900]
    rows = bpe.encode(documents(spark, odd), RANKS)
    for r in bpe.decode(rows.select("doc_id", "ids"), RANKS).collect():
        assert list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) == expected.encode_ordinary(odd[r.doc_id] or "")
        assert bytes(r.decoded) == (odd[r.doc_id] or "").encode()


def test_rank_files_that_differ_in_a_late_token_give_their_own_ids(spark, tmp_path):
    common = [bytes([b]) for b in range(256)] + [bytes([a, b]) for a in range(5) for b in range(256)]
    for last, want in ((b"zq", 1), (b"zx", 2)):
        path = tmp_path / last.decode()
        path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(token), rank) for rank, token in enumerate([*common, last])))
        rows = bpe.encode(documents(spark, ["zq"] * 64), str(path)).collect()
        assert {len(r.ids) // 4 for r in rows} == {want}


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/ b", "x" * 2_000), (2, None, "x" * 2_000), (3, "http://a/c", "short"), (4, "http://a/d", "short"), (5, "u", None), (6, "u", "é\r\n\r\n" * 400)]
    folder = shared_folder(spark)
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, roll_bytes=300)
    got = {int(r.id): r for r in read_archives(spark, folder).collect()}
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 7)] == [("revisit", "2"), *[("response", None)] * 5]
    assert all(bytes(got[i].payload).decode() == (html or "") for i, _, html in pages[1:])
    assert got[1].payload_bytes == 2_000 and got[1].payload_digest == got[2].payload_digest


def test_secrets_by_pattern_and_by_randomness(spark):
    rng = random.Random(3)
    # made-up credentials, for the test only
    keys = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789", k=32)) for _ in range(200)]
    words = "the parser reads configuration_values from environment_variables and returns information "
    docs = documents(spark, [f"{words} password = '{k}' {words}" for k in keys[1:]] + [f"{words}{keys[0]} end", None, words, "token: abc AKIA" + "Z" * 16 + " " + "0a" * 12])
    model = train_model(labelled_samples(docs.where("doc_id < 199"), text="text", doc_id="doc_id", size=1_000))
    found = {r.doc_id: r.secrets for r in scan(docs, model).collect()}
    assert [s.kind for s in found[0]] == ["assign"]
    assert [(s.kind, s.end - s.start) for s in found[199]] == [("random", 32)]
    assert found[200] == found[201] == [] and [s.kind for s in found[202]] == ["access", "hex"]


def test_languages_are_told_apart_on_texts_not_seen(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["sch", "ein", "ung", "ber"]}

    def text(language):
        return " ".join("".join(rng.choices(syllables[language], k=3)) for _ in range(15))

    model = train([(text(x), x) for x in syllables for _ in range(30)], steps=60)
    rows = [(text(x), x) for x in syllables for _ in range(20)] + [(None, "und"), ("", "und"), ("12 - 3", "und")]
    got = identify(spark.createDataFrame(rows, "text string, lang_pred string").withColumn("want", F.col("lang_pred")), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)


def main_texts(spark, pages):
    """Main text of each page of one host."""
    rows = spark.createDataFrame([(i, f"http://h/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_main_text_of_marked_and_unmarked_pages(spark):
    page = ("<html><head><title>t</title></head><nav>menu</nav><article><header><h1>A &amp; B</h1></header><p>One <b>t</b>wo<br>three"
            "<div class='comments'>nice</div><form>x</form></article><footer>f</footer>")
    got = extract_main_text(spark.createDataFrame([(1, "http://h/1", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "A & B One two three", 2: "", 3: ""}
    repeated = "<div>all rights reserved by the owners of this fine site</div>"
    assert main_texts(spark, [f"<div>story number {i} tells of thing {i}</div>{repeated}" for i in range(3)]) == [
        f"story number {i} tells of thing {i}" for i in range(3)]


def test_main_text_survives_wrappers_named_after_what_they_also_hold():
    beside = "<div class='sidebar'>links</div>"
    assert main_text(blocks(f"<div class='content-sidebar-wrap'><main>text</main>{beside}more links</div>"), None) == "text"
    assert blocks(f"<div class='has-comments'><article>text{beside}</article></div>") == [(True, "text")]
    assert blocks("<main><div id='with-nav'><article>text<div class='comments'><article>nice</article></div></article></div></main>") == [(True, "text")]
    assert blocks("<aside><div class='related'><article>other</article></div></aside>") == []


@pytest.mark.parametrize("page,text", [
    ("<article>story</article><div id='comments'><article class='comment'>nice</article></div>", "story"),
    ("<article>story<section id='comments'>nice</section></article>", "story"),
    ("<article>story</article><div class='related'><article>other</article></div>", "story"),
    ("<html><head><title>t</title><body><p>story", "story"),
    ("<title>t</title><head><meta charset='utf-8'>story", "story"),
    ("<article><h2 id='related-work'>Related work</h2><section id='navigation-at-sea'>stars</section></article>", "Related work stars"),
    ("<div class='container has-sidebar'><p>story</p><div class='sidebar'>links</div></div>", "story"),
    ("<div class='content-sidebar-wrap'><p>story</p><ul><li class='share'>post<li>one</ul></div>", "story one"),
    ("<p class='notice'>closed today<p>story", "story"),
    ("<div class='sidebar'><main>story</main></div>", "story"),
])
def test_main_text_by_markup(page, text):
    """Made-up pages: comments, open heads, subjects named like menus, and wrappers."""
    assert " ".join(found for _, found in blocks(page)) == text


def test_copies_of_a_page_keep_their_text(spark):
    story = "<div>one story that is long enough to hold a run of words</div>"
    pages = [story, f"<link rel='canonical' href='/0'>{story}", story]
    assert main_texts(spark, pages) == [re.sub("<[^>]*>", "", story)] * 3


def test_text_that_two_of_many_pages_repeat_is_dropped(spark):
    """Made-up pages of one host: each notice is on two of 300 pages, one of them marked for some."""
    def page(i):
        notice = " ".join(f"notice{i % 150}word{k}" for k in range(10))
        return f"<div>story number {i} tells of thing {i}</div><div>{notice}</div>" + "<main>m</main>" * (i >= 280)

    assert main_texts(spark, map(page, range(300))) == [f"story number {i} tells of thing {i}" if i < 280 else "m" for i in range(300)]
    assert main_texts(spark, [page(i) for i in range(150)]) == [re.sub("<[^>]*>", " ", page(i)).replace("  ", " ").strip() for i in range(150)]


def test_a_large_vector_stops_no_search(spark):
    rows = [(i, [float(i % 7), 1.0, -0.5]) for i in range(40)] + [(50, [2.0**40, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_matches(table, F.col("vec_id") % 50 == 0, k=3).collect()}
    whole = {i: [math.floor(256 * v) for v in x] for i, x in rows}
    for query in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], x)), i) for i, x in whole.items() if i != query)
        assert [got[query, rank] for rank in (1, 2, 3)] == [(i, -score) for score, i in scores[:3]]


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in identify(docs, train([])).select("lang_pred", "score").collect()] == [("und", 0.0)] * 2
