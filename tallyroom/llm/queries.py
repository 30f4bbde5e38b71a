"""The corpus operators as queries over a folder of tables, with digests of their results.

Each function takes (spark, folder) and reads `documents`, `pages`, `embeddings` or
`benchmark` as Parquet from that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.llm.bpe import encode
from tallyroom.llm.clusters import cluster_vectors
from tallyroom.llm.common import shared_folder
from tallyroom.llm.decontaminate import find_contamination
from tallyroom.llm.language import Model, identify, labelled_sample, train
from tallyroom.llm.lines import dedup_lines
from tallyroom.llm.pages import extract_main_text
from tallyroom.llm.passages import drop_repeated_passages
from tallyroom.llm.secrets import labelled_samples, scan, train_model
from tallyroom.llm.simhash import near_duplicates
from tallyroom.llm.similar import similar_documents
from tallyroom.llm.topk import top_matches
from tallyroom.llm.warc import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after dropping lines that an earlier document holds: line counts and text digest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and which items they come from."""
    found = find_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    docs = encode(table(spark, folder, "documents").select("doc_id", "text"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return similar_documents(table(spark, folder, "documents"), words_per_token=4, per_cent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def language_model(docs: DataFrame) -> Model:
    """A model trained on about 3,000 documents that aren't held out."""
    return train(labelled_sample(docs, doc_id="doc_id", text="text", language="lang", use=~held_out(), size=3_000))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, as learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    return identify(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives that this query writes to shared storage."""
    archives = shared_folder(spark)
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = scan(docs, train_model(labelled_samples(docs, text="text", doc_id="doc_id", size=10_000)))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after dropping every 50 bytes that an earlier document holds: counts and digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, width=50).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def near_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of those that differ in three bits or fewer."""
    return near_duplicates(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, with inertias and a digest of its centroid."""
    return cluster_vectors(table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256).alias("centroid_sha256"))
