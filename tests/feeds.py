"""Small feed archives built in tests. All names and counts are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import SparkSession

from tallyroom import schemas as S
from tallyroom.sources.tables import FeedInputs

BASE_TIME = dt.datetime(2031, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def zip_bytes(members: dict[str, bytes | str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data.encode("utf-8") if isinstance(data, str) else data)
    return buf.getvalue()


def feed_zip(xml: str) -> bytes:
    return zip_bytes({"publicResults.xml": xml})


def archive_rows(blobs: list[bytes], election: str = "golden", start: int = 0) -> list[tuple]:
    """feed_archives rows landing one minute apart, in list order."""
    rows = []
    for i, blob in enumerate(blobs):
        when = BASE_TIME + dt.timedelta(minutes=start + i)
        rows.append((f"landing/{election}/snap-{start + i:04d}.zip", election, when, len(blob), blob))
    return rows


def inputs(spark: SparkSession, archives: list[tuple], area_word: str = "district",
           elections: list[str] | None = None, ledger: list[tuple] | None = None,
           stored: list[tuple] | None = None) -> FeedInputs:
    names = elections or sorted({row[1] for row in archives}) or ["golden"]
    return FeedInputs(
        elections=spark.createDataFrame(
            [(e, area_word, e.title(), dt.date(2031, 3, 1)) for e in names], S.ELECTIONS),
        feed_archives=spark.createDataFrame(archives, S.FEED_ARCHIVES),
        sync_ledger=spark.createDataFrame(ledger or [], S.SYNC_LEDGER),
        stored_results=spark.createDataFrame(stored or [], S.RESULTS),
    )


# The two-snapshot count used throughout the tests: snapshot 2 revises a count
# down, omits booth (1, 2), adds unknown booth (1, 9), withdraws one TCP count
# and sets another to zero.
SNAPSHOT_1 = """<election>
  <generationDateTime>2015-01-31T19:00:00</generationDateTime>
  <parties>
    <party code="ALP" name="Party A"/><party code="LNP" name="Party L"/>
    <party code="GRN" name="Party G"/><party code="ONP" name="Party O"/>
    <party code="KAP" name="Party K &amp; Friends"/>
  </parties>
  <districts>
    <district number="1" name="Northfield" enrolment="1000" percentRollCounted="21.50"
              declaredPartyCode="ALP" declaredBallotName="ASH">
      <candidates>
        <candidate ballotOrderNumber="1" ballotName="ASH" party="ALP" gender="F" sitting="true"/>
        <candidate ballotOrderNumber="2" ballotName="BIRCH" party="LNP" gender="M"/>
        <candidate ballotOrderNumber="3" ballotName="CEDAR" party="GRN"/>
        <candidate ballotOrderNumber="4" ballotName="O'DALE"/>
      </candidates>
      <booths>
        <booth id="1" name="Hall" typeCode="PB"><boothCandidates>
          <boothCandidate ballotOrderNumber="1"><primaryVotes>50</primaryVotes><n2cpVotes>70</n2cpVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="2"><primaryVotes>40</primaryVotes><n2cpVotes>45</n2cpVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="3"><primaryVotes>20</primaryVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="4"><primaryVotes>5</primaryVotes></boothCandidate>
        </boothCandidates></booth>
        <booth id="2" name="School" typeCode="PB"><boothCandidates>
          <boothCandidate ballotOrderNumber="1"><primaryVotes>30</primaryVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="2"><primaryVotes>60</primaryVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="3"><primaryVotes>10</primaryVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="4"><primaryVotes>0</primaryVotes></boothCandidate>
        </boothCandidates></booth>
      </booths>
    </district>
    <district number="2" name="Southvale" enrolment="800">
      <candidates>
        <candidate ballotOrderNumber="1" ballotName="ELM" party="LNP"/>
        <candidate ballotOrderNumber="2" ballotName="FIR" party="KAP"/>
        <candidate ballotOrderNumber="3" ballotName="GUM" party="ONP"/>
      </candidates>
      <booths>
        <booth id="1" name="Depot"><boothCandidates>
          <boothCandidate ballotOrderNumber="1"><primaryVotes>25</primaryVotes><n2cpVotes>30</n2cpVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="2"><primaryVotes>35</primaryVotes><n2cpVotes>42</n2cpVotes></boothCandidate>
          <boothCandidate ballotOrderNumber="3"><primaryVotes>12</primaryVotes></boothCandidate>
        </boothCandidates></booth>
      </booths>
    </district>
  </districts>
</election>"""

SNAPSHOT_2 = """<election>
  <generationDateTime>2015-01-31T20:00:00</generationDateTime>
  <districts>
    <district number="1" name="Northfield" enrolment="1000"><booths>
      <booth id="1" name="Hall"><boothCandidates>
        <boothCandidate ballotOrderNumber="1"><primaryVotes>48</primaryVotes><n2cpVotes>68</n2cpVotes></boothCandidate>
        <boothCandidate ballotOrderNumber="2"><primaryVotes>42</primaryVotes><n2cpVotes>47</n2cpVotes></boothCandidate>
        <boothCandidate ballotOrderNumber="3"><primaryVotes>20</primaryVotes></boothCandidate>
        <boothCandidate ballotOrderNumber="4"><primaryVotes>5</primaryVotes></boothCandidate>
      </boothCandidates></booth>
      <booth id="9" name="Postal"><boothCandidates>
        <boothCandidate ballotOrderNumber="1"><primaryVotes>7</primaryVotes></boothCandidate>
      </boothCandidates></booth>
    </booths></district>
    <district number="2" name="Southvale" enrolment="800"><booths>
      <booth id="1" name="Depot"><boothCandidates>
        <boothCandidate ballotOrderNumber="1"><primaryVotes>25</primaryVotes></boothCandidate>
        <boothCandidate ballotOrderNumber="2"><primaryVotes>35</primaryVotes><n2cpVotes>0</n2cpVotes></boothCandidate>
        <boothCandidate ballotOrderNumber="3"><primaryVotes>12</primaryVotes></boothCandidate>
      </boothCandidates></booth>
    </booths></district>
  </districts>
</election>"""
