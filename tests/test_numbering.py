"""Skew-safe numbering and predecessor lookup against window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyroom.operators.numbering import number_within, with_previous, with_running_sums


def _rows(spark):
    # 60,000 rows, a third of them in one group, so range bounds come from a sample.
    return spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("grp"),
        ((F.col("id") * 7919) % 60_000).alias("ord"),
        (F.col("id") % 5).alias("val"))


def test_number_within_matches_row_number(spark):
    df = _rows(spark)
    got = number_within(df, ["grp"], ["ord"], "n", num_partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy("ord"))
                         .cast("bigint"))
    assert got.count() == 60_000
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_with_previous_matches_lag(spark):
    df = _rows(spark)
    got = with_previous(df, ["grp"], "ord", ["val"])
    w = Window.partitionBy("grp").orderBy("ord")
    want = (df.withColumn("prev_val", F.lag("val").over(w))
            .withColumn("has_prev", F.lag(F.lit(True)).over(w).isNotNull()))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_running_sums_match_a_window(spark):
    df = _rows(spark)
    got = with_running_sums(df, ["grp"], "ord", ["val"], "following")
    w = Window.partitionBy("grp").orderBy("ord")
    want = df.select("grp", "ord", F.sum("val").over(w).alias("val"), F.lead("ord").over(w).alias("following"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == 60_000
