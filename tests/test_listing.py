"""Listing parse and fetch selection, against DuckDB SQL and hand-made listings."""

import duckdb
import pytest

from tallyroom.operators.listing import newest_file, newest_file_sql, newest_unseen, newest_unseen_sql
from tallyroom.sources.listing import LISTING_PARSE_SQL, parse_listing
from tallyroom import schemas as S


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("feed_listing", "held_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    listing = spark.read.parquet(f"{folder}/feed_listing.parquet")
    held = spark.read.parquet(f"{folder}/held_files.parquet")
    parsed = parse_listing(listing)
    assert sorted(map(tuple, parsed.collect())) == _duck(folder, LISTING_PARSE_SQL)
    assert sorted(map(tuple, newest_file(parsed).collect())) == \
        _duck(folder, newest_file_sql(LISTING_PARSE_SQL))
    assert sorted(map(tuple, newest_unseen(parsed, held).collect())) == \
        _duck(folder, newest_unseen_sql(LISTING_PARSE_SQL))


def _listing(spark, lines, feed="/f"):
    return spark.createDataFrame([(feed, i + 1, line) for i, line in enumerate(lines)],
                                 S.FEED_LISTING)


def test_parse_rules(spark):
    lines = [
        "-rw-r--r-- 1 ftp ftp 10 Jan 1 00:00 aec-mediafeed-Detailed-Verbose-1-20310322190512.zip\r",
        "total 12",
        "drwxr-xr-x 2 ftp ftp 4096 Jan 1 00:00 archive",
        "x aec-feed-1-readme.txt",
        "x aec-feed-1-latest.zip",
        "x aec-feed-1-20310322190512b.zip",
        "x aec-feed-1-20310322190512-",
        "prefixaec-feed-9-7.zip",
    ]
    rows = [(r.stamp, r.file_name) for r in parse_listing(_listing(spark, lines)).orderBy("position").collect()]
    assert rows == [
        (20310322190512, "aec-mediafeed-Detailed-Verbose-1-20310322190512.zip"),
        (0, "aectotal 12"),
        (0, "aecdrwxr-xr-x 2 ftp ftp 4096 Jan 1 00:00 archive"),
        (0, "aec-feed-1-readme.txt"),
        (0, "aec-feed-1-latest.zip"),
        (20310322190512, "aec-feed-1-20310322190512b.zip"),
        (20310322190512, "aec-feed-1-20310322190512-"),
        (7, "aec-feed-9-7.zip"),
    ]


def test_newest_numeric_order_and_ties(spark):
    parsed = parse_listing(_listing(spark, ["aec-a-9.zip", "aec-b-10.zip", "aec-c-10.zip"]))
    assert [(r.position, r.file_name) for r in newest_file(parsed).collect()] == [(2, "aec-b-10.zip")]


def test_no_positive_stamp_or_empty_listing(spark):
    parsed = parse_listing(_listing(spark, ["total 3", "aec-x-latest.zip"]))
    assert newest_file(parsed).count() == 0
    empty = parse_listing(spark.createDataFrame([], S.FEED_LISTING))
    assert newest_file(empty).count() == 0


def test_newest_held_gives_nothing(spark):
    parsed = parse_listing(_listing(spark, ["aec-a-1.zip", "aec-a-2.zip"]))
    held = spark.createDataFrame([("/f", "aec-a-2.zip"), ("/f", "aec-a-2.zip")], S.HELD_FILES)
    assert newest_unseen(parsed, held).count() == 0
    held_old = spark.createDataFrame([("/f", "aec-a-1.zip")], S.HELD_FILES)
    assert [r.file_name for r in newest_unseen(parsed, held_old).collect()] == ["aec-a-2.zip"]
