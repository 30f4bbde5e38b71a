"""Fetch selection over parsed listings: the newest file per feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTED = ["feed", "position", "stamp", "file_name"]


def newest_file(parsed: DataFrame) -> DataFrame:
    """Per feed, the line with the greatest stamp above 0; the first listed wins a tie.

    One grouping with max_by, combined map-side, so a feed with a large share
    of the lines costs one row per task before the shuffle.
    """
    best = F.max_by(F.struct(*LISTED), F.struct(F.col("stamp"), -F.col("position")))
    return (parsed.where(F.col("stamp") > 0)
            .groupBy("feed").agg(best.alias("_best"))
            .select("_best.*"))


def newest_unseen(parsed: DataFrame, held: DataFrame) -> DataFrame:
    """newest_file rows whose (feed, file_name) is not already held, compared exactly."""
    return newest_file(parsed).join(held.select("feed", "file_name"), ["feed", "file_name"],
                                    "left_anti").select(*LISTED)


def _newest_sql(parsed_sql: str) -> str:
    return f"""
WITH parsed AS ({parsed_sql}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY stamp DESC, position ASC) AS rn
  FROM parsed WHERE stamp > 0
)
SELECT feed, position, stamp, file_name FROM ranked WHERE rn = 1
"""


def newest_file_sql(parsed_sql: str) -> str:
    """Reference SQL (DuckDB) for newest_file over parsed listing rows."""
    return _newest_sql(parsed_sql)


def newest_unseen_sql(parsed_sql: str) -> str:
    """Reference SQL (DuckDB) for newest_unseen over parsed rows and a held_files table."""
    return f"""
WITH newest AS ({_newest_sql(parsed_sql)})
SELECT n.feed, n.position, n.stamp, n.file_name FROM newest n
WHERE NOT EXISTS (SELECT 1 FROM held_files h WHERE h.feed = n.feed AND h.file_name = n.file_name)
"""
