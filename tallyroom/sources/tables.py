"""The input tables of a load, read from one folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyroom import schemas as S


@dataclass(frozen=True)
class FeedInputs:
    """Landed archives, configured elections, and the state earlier loads left."""

    elections: DataFrame
    feed_archives: DataFrame
    sync_ledger: DataFrame
    stored_results: DataFrame


@dataclass(frozen=True)
class ListingInputs:
    """Remote folder listings and the manifest of files already fetched."""

    feed_listing: DataFrame
    held_files: DataFrame


def _table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def read_feed_inputs(spark: SparkSession, folder: str) -> FeedInputs:
    return FeedInputs(
        elections=_table(spark, folder, "elections", S.ELECTIONS),
        feed_archives=_table(spark, folder, "feed_archives", S.FEED_ARCHIVES),
        sync_ledger=_table(spark, folder, "sync_ledger", S.SYNC_LEDGER),
        stored_results=_table(spark, folder, "stored_results", S.RESULTS),
    )


def read_listing_inputs(spark: SparkSession, folder: str) -> ListingInputs:
    return ListingInputs(
        feed_listing=_table(spark, folder, "feed_listing", S.FEED_LISTING),
        held_files=_table(spark, folder, "held_files", S.HELD_FILES),
    )


def read_recheck_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives that landed while the counts were checked again, with the columns of feed_archives."""
    return _table(spark, folder, "recheck_archives", S.FEED_ARCHIVES)


def read_saved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Feed documents kept without an archive around them: path, area_word and content."""
    return _table(spark, folder, "saved_documents", S.SAVED_DOCUMENTS)
