"""Schemas of the input tables, the feed document and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("election", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SAVED_DOCUMENTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("area_word", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

ELECTIONS = T.StructType([
    T.StructField("election", T.StringType()),
    T.StructField("area_word", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("election_day", T.DateType()),
])

SYNC_LEDGER = T.StructType([
    T.StructField("election", T.StringType()),
    T.StructField("sync", T.LongType()),
    T.StructField("updated", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RESULTS = T.StructType([
    T.StructField("election", T.StringType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("booth_id", T.IntegerType()),
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("vote_type", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("last_update", T.TimestampType()),
    T.StructField("sync", T.LongType()),
])

RESULT_KEY = ["election", "area_id", "booth_id", "candidate_id", "vote_type"]

FEED_LISTING = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("line", T.StringType()),
])

HELD_FILES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


_INT, _LONG, _TEXT = T.IntegerType(), T.LongType(), T.StringType()


def _rows(name: str, /, **fields: T.DataType) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.StructType([T.StructField(f, t) for f, t in fields.items()])))


# What a feed document holds: one array per kind of element, in document order. The last five
# fields of an area count what it holds. `counted` stays text, which only Spark rounds.
PARSED_DOCUMENT = T.StructType([
    T.StructField("reason", _TEXT),
    T.StructField("updated_text", _TEXT),
    _rows("areas", area_id=_INT, area=_TEXT, enrolment=_INT, counted=_TEXT, declared_party=_TEXT, declared_name=_TEXT,
          candidates=_LONG, booths=_LONG, booth_candidates=_LONG, fp_votes=_LONG, tcp_votes=_LONG),
    _rows("booths", area_id=_INT, booth_id=_INT, name=_TEXT, type=_TEXT),
    _rows("candidates", area_id=_INT, ballot_position=_INT, ballot_name=_TEXT, party=_TEXT, gender=_TEXT, sitting=_TEXT),
    _rows("parties", code=_TEXT, name=_TEXT),
    _rows("counts", area_id=_INT, booth_id=_INT, candidate_id=_INT, primary_votes=_INT, tcp_votes=_INT),
])


def _stored(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in {"election": _TEXT, **fields}.items()])


_COORDINATE = T.DecimalType(15, 8)

# The tables a load keeps, each with a row set per election. Columns that no feed fills are for
# data from elsewhere and stay null.
STORED_TABLES = {
    "areas": _stored(area_id=_INT, area=_TEXT, enrolment=_INT, counted=T.DecimalType(5, 2), declared_party=_TEXT,
                     declared_name=_TEXT),
    "booths": _stored(**{"area_id": _INT, "booth_id": _INT, "name": _TEXT, "type": _TEXT, "in": _TEXT, "formal": _INT,
                         "informal": _INT, "total": _INT, "exhaust": _INT, "orig_name": _TEXT, "description": _TEXT,
                         "address": _TEXT, "suburb": _TEXT, "latitude": _COORDINATE, "longitude": _COORDINATE}),
    "candidates": _stored(area_id=_INT, ballot_position=_INT, ballot_name=_TEXT, surname=_TEXT, givennames=_TEXT,
                          party=_TEXT, gender=_TEXT, sitting=_TEXT),
    "parties": _stored(code=_TEXT, name=_TEXT),
    "vote_types": _stored(vote_type=_INT, type=_TEXT, description=_TEXT),
    "results": RESULTS,
}

LEDGER = T.StructType([
    T.StructField("election", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("sync", T.LongType()),
    T.StructField("updated", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
