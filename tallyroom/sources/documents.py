"""Feed documents: unzip, check and parse the XML of every snapshot archive.

One row per archive comes out, carrying the validation verdict and what the document holds, so
every later step reads one parse. It all happens in the task that reads the archive; only what
was parsed goes on to Spark, not the XML.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyroom.config import DEFAULT_AREA_WORD, FEED_MEMBER
from tallyroom.functions.values import feed_wall_clock
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.schemas import PARSED_DOCUMENT
from tallyroom.sources import archives as A
from tallyroom.sources import feed_xml

# Executors get these modules' functions by value, so they needn't have this package.
for module in (A, feed_xml, sys.modules[__name__]):
    register_pickle_by_value(module)

# An output batch ends once this many bytes of XML have gone into it.
BATCH_BYTES = 4 * 1024 * 1024


def with_area_word(archives: DataFrame, elections: DataFrame) -> DataFrame:
    """Attach each archive's area word; elections without a row use the default."""
    # The archive rows carry their documents, so the lookup is broadcast
    # (size checked) rather than shuffled against them.
    words = broadcast_if_small(elections.select("election", F.col("area_word").alias("_word")))
    return (archives.join(words, "election", "left")
            .withColumn("area_word", F.coalesce("_word", F.lit(DEFAULT_AREA_WORD)))
            .drop("_word"))


def _lists(rows_of_each: list[list], kind: pa.ListType) -> pa.Array:
    """A list of rows per document as an Arrow array of structs."""
    offsets = [0]
    for rows in rows_of_each:
        offsets.append(offsets[-1] + len(rows))
    fields = kind.value_type.fields
    columns = list(zip(*(row for rows in rows_of_each for row in rows))) or [[]] * len(fields)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, type=kind)


def _reader(schema: pa.Schema, member: str | None, batch_bytes: int):
    """Batch function: parse the document of every row (see parse_documents)."""
    kinds = ("areas", "booths", "candidates", "parties", "counts")
    with_xml, with_rejected = "xml" in schema.names, "rejected_content" in schema.names

    def parsed(blob: bytes, word: str) -> dict:
        reason, data = (None, blob) if member is None else A.read_member(blob, member)
        document = None if data is None else feed_xml.FeedDocument(data, word)
        out = {"size": len(data or b""), "reason": document.reason if document else reason,
               "updated_text": document and document.updated_text}
        accepted = out["reason"] is None
        out.update((kind, getattr(document, kind) if accepted else []) for kind in kinds)
        out["xml"] = data if with_xml and accepted else None
        out["rejected_content"] = blob if with_rejected and not accepted else None
        return out

    def batch(rows: pa.RecordBatch, documents: list[dict]) -> pa.RecordBatch:
        columns = []
        for field in schema:
            if field.name in kinds:
                columns.append(_lists([d[field.name] for d in documents], field.type))
            elif field.name in documents[0]:
                columns.append(pa.array([d[field.name] for d in documents], field.type))
            else:
                columns.append(rows.column(field.name).cast(field.type))
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            documents, size, start = [], 0, 0
            for i, (blob, word) in enumerate(zip(rows.column("content"), rows.column("area_word")), 1):
                documents.append(parsed(blob.as_py(), word.as_py()))
                size += documents[-1]["size"]
                if size >= batch_bytes or i == rows.num_rows:
                    yield batch(rows.slice(start, i - start), documents)
                    documents, size, start = [], 0, i

    return read


def parse_documents(archives: DataFrame, member: str | None = FEED_MEMBER, xml: bool = False,
                    rejected_content: bool = False) -> DataFrame:
    """Check and parse every archive's feed document.

    `archives` has content (a ZIP file, or with member=None the document itself) and area_word;
    its other columns but `length` are kept. Output adds updated_text, updated, areas, booths,
    candidates, parties and counts (see `PARSED_DOCUMENT`; empty unless the document is
    accepted), reason (the first failing check, or null: 'bad_archive', 'no_member', 'bad_xml',
    'no_timestamp', 'bad_value') and accepted; on request also xml, an accepted document's text,
    and rejected_content, the bytes of a row whose document is rejected.
    """
    kept = [f for f in archives.schema.fields if f.name not in ("content", "length")]
    asked = [name for name, wanted in (("xml", xml), ("rejected_content", rejected_content)) if wanted]
    schema = T.StructType(kept + [T.StructField(name, T.BinaryType()) for name in asked] + PARSED_DOCUMENT.fields)
    parsed = A.spread(archives.select(*[f.name for f in kept], "content")).mapInArrow(
        _reader(to_arrow_schema(schema), member, BATCH_BYTES), schema)
    if xml:
        parsed = parsed.withColumn("xml", F.col("xml").cast("string"))
    return (parsed.withColumn("updated", feed_wall_clock(F.col("updated_text")))
            .withColumn("accepted", F.col("reason").isNull()))
