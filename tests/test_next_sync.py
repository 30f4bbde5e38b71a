import duckdb

from tallyroom.operators.ledger import NEXT_SYNC_SQL
from tallyroom.plans import queries as Q


def test_next_sync_against_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name in ("elections", "feed_archives", "sync_ledger"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = sorted(con.execute(NEXT_SYNC_SQL).fetchall())
    assert sorted(map(tuple, Q.next_sync(spark, folder).collect())) == want
