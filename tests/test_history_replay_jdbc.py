"""Summary history, snapshot replay and database delivery. Counts are made up."""

import datetime as dt
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeds import SNAPSHOT_1, SNAPSHOT_2, archive_rows, feed_zip, inputs
from tallyroom.operators import flatten as FL
from tallyroom.plans import queries as Q
from tallyroom.plans import stored as ST
from tallyroom.plans.feed import FeedRun
from tallyroom.sinks.documents import DocumentStore
from tallyroom.staging import shared_folder


def test_replay_returns_one_archives_votes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    numbered = ST.sync_ledger(spark, folder).where("status = 'loaded'").orderBy("path").first()
    replayed = ST.snapshot_replay(spark, folder, numbered.election, numbered.sync)
    votes = Q.all_votes(spark, folder).where(F.col("path") == numbered.path)
    assert sorted(tuple(r) for r in replayed.drop("sync").select(*votes.columns).collect()) == \
        sorted(tuple(r) for r in votes.collect())
    assert {r.sync for r in replayed.collect()} == {numbered.sync}
    assert ST.snapshot_replay(spark, folder, numbered.election, 10_000).count() == 0


def test_document_store(spark):
    same, other = feed_zip(SNAPSHOT_1), feed_zip(SNAPSHOT_2)
    given = inputs(spark, archive_rows([same, b"junk", other, same]) + archive_rows([same], election="second"),
                   ledger=[("golden", 7, None, dt.datetime(2031, 1, 1))])
    store = DocumentStore(spark, shared_folder(spark, "documents"))
    for _ in range(2):
        store.add(given.feed_archives, given.elections, given.sync_ledger)
        rows = sorted((r.election, r.sync, r.stored_sync, r.size, r.sha256) for r in store.contents().collect())
        sizes = [(len(x.encode()), hashlib.sha256(x.encode()).hexdigest()) for x in (SNAPSHOT_1, SNAPSHOT_2)]
        assert rows == [("golden", 2, 2, *sizes[0]), ("golden", 4, 4, *sizes[1]), ("golden", 5, 2, *sizes[0]),
                        ("second", 1, 1, *sizes[0])]
        assert store.documents().count() == 3
    replayed = FL.all_votes(store.replay("golden", 5, "district"))
    straight = FL.all_votes(FeedRun(spark, given).accepted.where("path LIKE '%golden/snap-0003%'"))
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, straight.collect())) != []
    assert store.replay("golden", 3, "district").collect() == []
