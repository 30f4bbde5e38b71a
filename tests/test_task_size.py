"""What a single task has to hold, however many archives there are."""

from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feeds import SNAPSHOT_1, SNAPSHOT_2, archive_rows, feed_zip, inputs
from tallyroom.operators.dimensions import chosen_snapshots
from tallyroom.operators.history import count_changes
from tallyroom.operators.merge import merge_results
from tallyroom.plans import feed
from tallyroom.plans import queries as Q
from tallyroom.plans import stored as ST
from tallyroom.plans.feed import FeedRun
from tallyroom.sources.archives import ARCHIVES_PER_TASK, spread


def test_tasks_follow_the_number_of_archives(spark):
    cores = spark.sparkContext.defaultParallelism
    archives = spark.range(3 * cores * ARCHIVES_PER_TASK).select(F.col("id").cast("string").alias("path"))
    assert spread(archives).rdd.getNumPartitions() == 3 * cores


def test_a_task_gets_the_archives_of_few_elections(spark):
    cores = spark.sparkContext.defaultParallelism
    archives = spark.range(4 * cores * ARCHIVES_PER_TASK).select(
        F.concat(F.lit("e"), F.col("id") % cores).alias("election"), F.col("id").cast("string").alias("path"))
    held = spread(archives).groupBy(F.spark_partition_id()).agg(F.countDistinct("election").alias("elections"))
    assert held.agg(F.max("elections")).first()[0] <= 3


def test_stored_documents_are_read_a_few_at_a_time(spark):
    archives = archive_rows([feed_zip(SNAPSHOT_1)] * 50)
    run = FeedRun(spark, inputs(spark, archives), shared=True)
    files = [pq.ParquetFile(unquote(urlsplit(f).path)).metadata for f in run.snapshots.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 50 and max(groups) <= 16


def test_merge_keeps_keys_not_writes_in_memory(spark):
    run = FeedRun(spark, inputs(spark, archive_rows([feed_zip(SNAPSHOT_1)])))
    plan = merge_results(run.inputs.stored_results, run.writes, run.now)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_choosing_snapshots_sorts_no_documents(spark):
    run = FeedRun(spark, inputs(spark, archive_rows([feed_zip(SNAPSHOT_1)])), shared=True)
    plan = chosen_snapshots(run.accepted)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_writes_are_sent_once_to_find_changes(spark):
    run = FeedRun(spark, inputs(spark, archive_rows([feed_zip(SNAPSHOT_1)])), shared=True)
    changes = count_changes(run.inputs.stored_results, run.writes, run.snapshot_indexes, lambda rows: rows)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    # The stored rows are made distinct before, which is the other exchange.
    assert plan.count("Exchange hashpartitioning") == 2


def test_swings_read_stored_changes_not_all_writes(spark, monkeypatch):
    run = FeedRun(spark, inputs(spark, archive_rows([feed_zip(SNAPSHOT_1), feed_zip(SNAPSHOT_2)])), shared=True)
    monkeypatch.setattr(Q, "with_recheck", lambda *_: run)
    for query in (Q.booth_swing, Q.lead_changes):
        plan = query(spark, "")._jdf.queryExecution().optimizedPlan().toString()
        assert "posexplode(counts" not in plan


def test_last_write_of_a_snapshot_counts(spark):
    # Made-up writes: the first snapshot gives a key twice, the second repeats the later count.
    run = FeedRun(spark, inputs(spark, []))
    writes = spark.createDataFrame([("e", 1, 1, 1, 2, 5, 1, 1), ("e", 1, 1, 1, 2, None, 2, 1), ("e", 1, 1, 1, 2, None, 1, 2),
                                    ("e", 1, 1, 1, 2, 5, 1, 3)], "election string, area_id int, booth_id int, "
                                   "candidate_id int, vote_type int, votes int, position int, sync bigint")
    snaps = spark.createDataFrame([("e", i, i) for i in (1, 2, 3)], "election string, sync bigint, idx bigint")
    changes = count_changes(run.inputs.stored_results, writes, snaps, lambda rows: rows)
    assert sorted((r.idx, r.votes, r.prev_votes, r.has_prev) for r in changes.collect()) == [
        (1, None, None, False), (3, 5, None, True)]


def test_results_read_once_are_not_stored_between(spark, monkeypatch):
    given = inputs(spark, archive_rows([feed_zip(SNAPSHOT_1), feed_zip(SNAPSHOT_2)]))
    monkeypatch.setattr(Q, "read_feed_inputs", lambda *_: given)
    for df in (Q.results_with_vote_types(spark, ""), Q.results_as_of_sync(spark, "", "golden", 2)):
        assert "MapInArrow" in df._jdf.queryExecution().optimizedPlan().toString()
        assert df.count() > 0


def test_only_changed_counts_are_labelled(spark):
    run = FeedRun(spark, inputs(spark, archive_rows([feed_zip(SNAPSHOT_1)] * 3)), shared=True)
    labelled = []
    changes = count_changes(run.inputs.stored_results, run.writes, run.snapshot_indexes, lambda rows: labelled.append(rows) or rows)
    assert labelled[0].count() == changes.count() == run.writes.where("sync = 1").count()


def test_both_runs_of_a_night_share_one_parse(spark, data_dir, monkeypatch):
    def again(*_, **__):
        raise AssertionError("archives are parsed again")

    monkeypatch.setattr(feed, "parse_documents", again)
    assert ST.count_night(spark, f"{data_dir}/sf0.001").count() > 0
    assert ST.published_views(spark, f"{data_dir}/sf0.001").count() > 0
