"""The booth summary during the count, kept current booth by booth.

The latest counts of every booth are the state of a stream over landed archives. A snapshot
touches the booths it lists, and only their rows of the summary are made and published anew, so
the cost of a micro-batch follows what landed, not what has been counted so far.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tallyroom.operators import flatten as FL
from tallyroom.operators.summaries import BOOTH_KEYS, booth_summary
from tallyroom.sources.documents import parse_documents, with_area_word

register_pickle_by_value(sys.modules[__name__])  # executors needn't have this package

_COUNT = "candidate_id int, vote_type int, party string, votes int"
_COUNTS = "election string, area_id int, area string, booth_id int, booth_name string, party string, vote_type int, votes int"
_COUNT_ROW = Row(*BOOTH_KEYS, "party", "vote_type", "votes")
_STORES = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class BoothCounts(StatefulProcessor):
    """The latest count of every candidate and vote type at one booth; gives all of them on a change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._counts = handle.getListState("counts", _COUNT)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self._counts.put([tuple(count) for count in initialState.counts])

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        counts = {count[:2]: (None, *count[2:]) for count in self._counts.get()} if self._counts.exists() else {}
        for row in rows:
            count, order = (row.candidate_id, row.vote_type), (row.modification_time, row.path, row.position)
            if count not in counts or counts[count][0] is None or order > counts[count][0]:
                counts[count] = order, row.party, row.votes
        self._counts.put([(*count, party, votes) for count, (_, party, votes) in counts.items()])
        for (_, vote_type), (_, party, votes) in counts.items():
            yield _COUNT_ROW(*key, party, vote_type, votes)

    def close(self) -> None:
        pass


def start_live_summary(spark: SparkSession, archives: DataFrame, elections: DataFrame, stored: DataFrame, label,
                       folder: str, available_now: bool = True) -> StreamingQuery:
    """Publish the booth summary to `folder` after every micro-batch of landed archives.

    stored: the results that earlier loads left, from which the counts start; label(results)
    joins results with their labels and drops those without, as the summary shows them. The
    stream's checkpoint lies in `folder` too: a restart goes on where the stream stopped, and a
    batch that runs again replaces what it had published. Read the summary with live_summary.
    """
    start = label(stored.distinct())
    summary = booth_summary(start)
    summary.write.mode("overwrite").parquet(f"{folder}/summary/batch=-1")
    initial = start.groupBy(*BOOTH_KEYS).agg(
        F.collect_list(F.struct("candidate_id", "vote_type", "party", "votes")).alias("counts"))
    snapshots = parse_documents(with_area_word(archives, elections)).where(F.col("accepted"))
    votes = label(FL.all_votes(snapshots, carry=("modification_time",)))
    counts = votes.groupBy(*BOOTH_KEYS).transformWithState(
        BoothCounts(), _COUNTS, "Update", "None", initialState=initial.groupBy(*BOOTH_KEYS))

    def publish(touched: DataFrame, batch_id: int) -> None:
        booth_summary(touched).write.mode("overwrite").parquet(f"{folder}/summary/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    before = {name: spark.conf.get(name) for name in _STORES}
    try:
        for name, value in _STORES.items():
            spark.conf.set(name, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def live_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The booth summary as last published: each booth's row from the newest batch that touched it."""
    published = spark.read.parquet(f"{folder}/summary")
    columns = [c for c in published.columns if c != "batch"]
    return (published.groupBy("election", "area_id", "booth_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
            .select("row.*"))
