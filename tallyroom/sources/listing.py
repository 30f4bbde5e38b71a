"""Directory listings of the remote feed folders, one row per raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_listing(listing: DataFrame, marker: str = "aec") -> DataFrame:
    """Read each listing line's numeric file stamp and file name.

    stamp_text is the text after the line's last '-' (ignoring '-' at the
    very end), up to the first '.' after it. stamp is its leading digits as a
    number, 0 when there are none ('latest', 'readme', 'total 12').
    file_name is `marker` plus the text after the last `marker` in the line.
    """
    line = F.regexp_replace(F.col("line"), "\r$", "")
    tail = F.substring_index(F.regexp_replace(line, "-+$", ""), "-", -1)
    stamp_text = F.substring_index(tail, ".", 1)
    digits = F.regexp_extract(stamp_text, r"^\s*([0-9]+)", 1)
    stamp = F.coalesce(digits.try_cast("bigint"), F.lit(0)).cast("bigint")
    file_name = F.concat(F.lit(marker), F.substring_index(line, marker, -1))
    return listing.select("feed", "position", stamp.alias("stamp"), file_name.alias("file_name"))


# Reference SQL (DuckDB) for parse_listing over a table named feed_listing.
LISTING_PARSE_SQL = r"""
WITH lines AS (
  SELECT feed, position, regexp_replace(line, '\r$', '') AS line FROM feed_listing
), parts AS (
  SELECT feed, position, line,
         split_part(regexp_extract(regexp_replace(line, '-+$', ''), '[^-]*$'), '.', 1) AS stamp_text
  FROM lines
)
SELECT feed, position,
       CAST(coalesce(try_cast(nullif(regexp_extract(stamp_text, '^\s*([0-9]+)', 1), '') AS BIGINT), 0)
            AS BIGINT) AS stamp,
       'aec' || CASE WHEN strpos(line, 'aec') > 0 THEN regexp_extract(line, '^.*aec(.*)$', 1)
                     ELSE line END AS file_name
FROM parts
"""
