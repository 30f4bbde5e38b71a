"""Dense 1-based numbering of rows within a group, safe for very large groups.

`row_number()` over a window partitioned by the group sorts a whole group in
one task; when one election holds a large share of all archives that task
becomes the job. Here the rows are range-partitioned on (group, order) so a
large group spans many tasks, each task numbers its slice locally, and a
small table of per-slice counts supplies each slice's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroom.staging import staged

# Consecutive order numbers that make a block (see block_number).
BLOCK = 512


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add out_col = 1-based position of each row within its group by order_cols.

    order_cols must be unique within a group (ties would be numbered
    arbitrarily). Group columns must not be null.

    The range-partitioned, locally numbered rows are stored once: range bounds
    come from a random sample, so two evaluations of the same plan may slice
    differently, and the per-slice offsets must be computed from the very rows
    they are added to.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols) + list(order_cols)
    # An explicit partition count keeps adaptive execution from coalescing
    # the slices.
    sliced = staged(df.repartitionByRange(num_partitions, *keys)
                    .sortWithinPartitions(*keys)
                    .withColumn("_slice", F.spark_partition_id())
                    .withColumn("_seq", F.monotonically_increasing_id()), "numbered")
    spans = (sliced.groupBy(*group_cols, "_slice")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (sliced.join(spans, list(group_cols) + ["_slice"])
            .withColumn(out_col, (F.col("_before") + F.col("_seq") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_slice", "_seq", "_n", "_first", "_before"))


def block_number(order_col: str) -> Column:
    """The block of BLOCK consecutive order numbers that a row belongs to."""
    return F.floor(F.col(order_col) / BLOCK)


def with_running_sums(df: DataFrame, group_cols: list[str], order_col: str, sums: list[str],
                      next_col: str) -> DataFrame:
    """Replace each of `sums` by its running total within the group, and add the next order number.

    A group is what one booth or candidate went through, with a row per snapshot at most: small,
    however many groups there are. `next_col` is null for a group's last row.
    """
    by_order = Window.partitionBy(*group_cols).orderBy(order_col)
    so_far = by_order.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[c for c in df.columns if c not in sums], *[F.sum(c).over(so_far).alias(c) for c in sums],
                     F.lead(order_col).over(by_order).alias(next_col))


def with_previous(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Add the previous row's value_cols within each group (prev_<col>) and has_prev.

    Groups are small, as for with_running_sums, so one sort of the rows finds it all.
    """
    by_order = Window.partitionBy(*group_cols).orderBy(order_col)
    return df.select(*df.columns, *[F.lag(c).over(by_order).alias(f"prev_{c}") for c in value_cols],
                     F.lag(F.lit(True)).over(by_order).isNotNull().alias("has_prev"))
