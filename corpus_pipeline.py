"""Clean a corpus: drop texts without letters, repeated lines, near copies and benchmark
passages, and count tokens.

`run(spark, folder)` reads `documents` and `benchmark` from the folder. Each stage's result is
written to shared storage and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.llm.bpe import encode
from tallyroom.llm.common import stored
from tallyroom.llm.decontaminate import drop_contaminated
from tallyroom.llm.language import identify
from tallyroom.llm.lines import dedup_lines
from tallyroom.llm.queries import language_model, table
from tallyroom.llm.similar import similar_documents


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no letter.

    Nothing else is rejected: a text in a language that the model hasn't learned stays, as it
    gets the nearest learned one, and no score is too low.
    """
    return identify(docs, language_model(docs)).where("lang_pred <> 'und'").select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line only in the first document that has it; drop documents left without text."""
    kept = dedup_lines(docs).where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, their number, and whether they decode to the text again."""
    rows = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), keep=False)
    return rows.select(*docs.columns, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       (F.col("decoded") == F.encode("text", "UTF-8")).alias("decodes"))


STAGES = [
    ("language identification", known_language),
    ("line dedup", unrepeated_lines),
    ("near copies", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("token encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
