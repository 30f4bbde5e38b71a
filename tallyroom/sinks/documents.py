"""Feed documents kept unpacked, so that any snapshot can be read again without its archive.

Under the root folder lie `documents`, with the bytes of each distinct document of an election once,
and `index`, which says for every sync which document it is. Documents are partitioned by election
and by ranges of BLOCK sync numbers, so finding one reads a small part of one election.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroom.operators.ledger import number_archives
from tallyroom.operators.sizing import broadcast_if_small
from tallyroom.sources.documents import parse_documents, with_area_word
from tallyroom.staging import DOCUMENTS_PER_GROUP, staged

BLOCK = 64
_INDEX = "election string, sync bigint, path string, stored_sync bigint, sha256 string, size bigint"
_DOCUMENTS = "stored_sync bigint, document binary, election string, block bigint"


class DocumentStore:
    """The documents of accepted snapshots under `root`, by election and sync number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def index(self) -> DataFrame:
        return self._read("index", _INDEX)

    def documents(self) -> DataFrame:
        return self._read("documents", _DOCUMENTS)

    def add(self, archives: DataFrame, elections: DataFrame, ledger: DataFrame) -> None:
        """Store the documents of accepted archives, numbered after `ledger`'s rows.

        Archives whose path is in the index are skipped, so a run that is repeated adds nothing.
        The index is written last, and what it doesn't name isn't read; should a run fail before
        that, the next one writes the same documents again and contents() shows them once.
        """
        held = self.index().select("election", "sha256", F.col("stored_sync").alias("held_sync")).distinct()
        known = broadcast_if_small(self.index().select("path"))
        numbered = broadcast_if_small(number_archives(archives, ledger).select("path", "sync"))
        parsed = parse_documents(with_area_word(archives.join(known, "path", "left_anti"), elections), xml=True)
        new = staged(parsed.where("accepted").join(numbered, "path").select(
            "election", "sync", "path", F.col("xml").cast("binary").alias("document"), F.sha2("xml", 256).alias("sha256")), "unpacked", DOCUMENTS_PER_GROUP)
        facts = new.select("election", "sync", "path", "sha256", F.octet_length("document").cast("bigint").alias("size"))
        first = facts.groupBy("election", "sha256").agg(F.min("sync").alias("first_sync"))
        index = staged(facts.join(first, ["election", "sha256"]).join(held, ["election", "sha256"], "left").select(
            "election", "sync", "path", F.coalesce("held_sync", "first_sync").alias("stored_sync"), "sha256", "size"), "index")
        distinct = broadcast_if_small(index.where("sync = stored_sync").select("path"))
        block = F.floor(F.col("sync") / BLOCK).alias("block")
        (new.join(distinct, "path", "left_semi").select(F.col("sync").alias("stored_sync"), "document", "election", block)
         .repartition("election", "block").write.option("parquet.block.row.count.limit", DOCUMENTS_PER_GROUP)
         .mode("append").partitionBy("election", "block").parquet(f"{self.root}/documents"))
        index.write.mode("append").parquet(f"{self.root}/index")

    def contents(self) -> DataFrame:
        """(election, sync, path, stored_sync, size, sha256) of every sync, measured on the stored bytes."""
        stored = (self.documents().select("election", "stored_sync", F.octet_length("document").cast("bigint").alias("size"),
                                          F.sha2("document", 256).alias("sha256")).distinct())
        return (self.index().select("election", "sync", "path", "stored_sync").join(stored, ["election", "stored_sync"])
                .select("election", "sync", "path", "stored_sync", "size", "sha256"))

    def replay(self, election: str, sync: int, area_word: str) -> DataFrame:
        """The parsed document of one sync (see parse_documents); no row when there is none."""
        entry = self.index().where((F.col("election") == election) & (F.col("sync") == sync)).first()
        stored_sync = entry.stored_sync if entry else -1
        document = self.documents().where((F.col("election") == election) & (F.col("block") == stored_sync // BLOCK)
                                          & (F.col("stored_sync") == stored_sync)).limit(1)
        return parse_documents(document.select(F.lit(entry and entry.path).cast("string").alias("path"), "election", F.lit(sync).cast("bigint").alias("sync"),
                                               F.lit(area_word).alias("area_word"), F.col("document").alias("content")), member=None)
