"""Named queries that load into a warehouse and read back what was written.

Each function takes (spark, folder), builds a new warehouse in the session's
shared checkpoint folder, brings in the results and ledger that earlier loads
left (stored_results, sync_ledger), runs the load over every landed archive
in `folder` and returns the stored rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroom.config import DEFAULT_AREA_WORD

from tallyroom.operators import flatten as FL
from tallyroom.operators.dimensions import vote_types
from tallyroom.operators.labels import labelled
from tallyroom.operators import ledger as LG
from tallyroom.plans import loads as LD
from tallyroom.plans.feed import FeedRun
from tallyroom.plans.queries import busiest_midpoint
from tallyroom.schemas import RESULTS
from tallyroom.sinks import jdbc as J
from tallyroom.sinks.documents import DocumentStore
from tallyroom.sinks.store import Warehouse, new_run_id
from tallyroom.sinks.views import booth_summary_view, detail_view
from tallyroom.sources.documents import parse_documents, with_area_word
from tallyroom.sources.tables import FeedInputs, read_feed_inputs
from tallyroom.staging import shared_folder, staged

SETUP_TABLES = ("areas", "booths", "candidates", "parties", "vote_types", "results", "ledger")


def seeded_warehouse(spark: SparkSession, inputs: FeedInputs, name: str) -> Warehouse:
    wh = Warehouse(spark, shared_folder(spark, name))
    LD.seed_warehouse(wh, inputs.stored_results, inputs.sync_ledger)
    return wh


def _named(inputs: FeedInputs) -> DataFrame:
    return LG.known_elections(inputs.elections, inputs.feed_archives)


def setup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Setup run over every landed archive; row counts of each election's tables after it."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "setup")
    LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, "setup")
    return LD.table_rows(wh, _named(inputs), SETUP_TABLES)


def results_load(spark: SparkSession, folder: str) -> DataFrame:
    """Results run over every landed archive; the stored results table after it."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "results")
    LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, "results")
    return wh.current("results")


def run_mode(spark: SparkSession, folder: str, mode: str = "results") -> DataFrame:
    """One run in `mode`; the ledger rows it appended, with the mode."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, f"run-{mode}")
    return LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, mode).ledger_rows()


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create results, ledger and vote-type tables where absent; created flag and row counts."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "ensure")
    named, run_id = _named(inputs), new_run_id()
    created = LD.ensure_tables(wh, LD.names(named), run_id)
    wh.commit(run_id, created)
    flags = spark.createDataFrame([(e, table, True) for table, elections in created.items() for e in elections],
                                  "election string, table_name string, created boolean")
    return (LD.table_rows(wh, named, tuple(created))
            .join(flags, ["election", "table_name"], "left")
            .select("election", "table_name", F.coalesce("created", F.lit(False)).alias("created"),
                    "rows"))


def _view_figures(wh: Warehouse, named: DataFrame) -> DataFrame:
    """Per election: rows of both of its views, and the votes that the second one shows."""
    shown = F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint")
    detail = detail_view(wh).groupBy("election").agg(F.count(F.lit(1)).alias("detail_rows"))
    booths = booth_summary_view(wh).groupBy("election").agg(
        F.count(F.lit(1)).alias("booth_rows"), F.sum("fp_votes").alias("fp_votes"), F.sum("tcp_votes").alias("tcp_votes"))
    figures = named.join(detail, "election", "left").join(booths, "election", "left")
    return figures.select("election", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("detail_rows", "booth_rows", "fp_votes", "tcp_votes")])


def published_views(spark: SparkSession, folder: str) -> DataFrame:
    """Setup then results run; the row counts of the views that the setup run defined."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "views")
    parsed = LD.parsed_archives(inputs.feed_archives, inputs.elections)
    for mode in ("setup", "results"):
        LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, mode, parsed=parsed)
    views = F.array(*[F.struct(F.concat(F.lit("vw_"), "election", F.lit(suffix)).alias("view_name"), F.col(rows).alias("rows"))
                      for suffix, rows in (("_results", "detail_rows"), ("_results_booth", "booth_rows"))])
    return _view_figures(wh, _named(inputs)).select("election", F.inline(views))


def count_night(spark: SparkSession, folder: str) -> DataFrame:
    """A setup run, then a results run: what each election's views show after either of them.

    Only the setup run defines views; after the results run they are read again as they are.
    """
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "night")
    named = staged(_named(inputs), "elections")
    phases = []
    parsed = LD.parsed_archives(inputs.feed_archives, inputs.elections)
    for mode in ("setup", "results"):
        LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, mode, parsed=parsed)
        ledger = wh.ledger().groupBy("election").agg(F.count(F.lit(1)).alias("ledger_rows"))
        figures = _view_figures(wh, named).join(ledger, "election", "left").withColumn("phase", F.lit(mode))
        # Kept now, as the views will show other votes after the next run.
        phases.append(staged(figures.select("election", "phase", "detail_rows", "booth_rows", "fp_votes", "tcp_votes",
                                            F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows")), "figures"))
    return phases[0].unionByName(phases[1])


def replace_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stored booths table per election after rebuilding it from each newest clean snapshot."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "dimension")
    run_id = new_run_id()
    wh.commit(run_id, LD.replace_dimensions(wh, FeedRun(spark, inputs, shared=True), run_id, ("booths",)))
    return wh.current("booths")


def snapshot_replay(spark: SparkSession, folder: str, election: str | None = None,
                    sync: int | None = None) -> DataFrame:
    """Votes of one archive, found by election and sync number; nothing is written.

    Without parameters: the busiest election at its middle sync. Only the chosen archive is unzipped and parsed.
    """
    if (election is None) != (sync is None):
        raise ValueError("give both election and sync, or neither")
    inputs = read_feed_inputs(spark, folder)
    if election is None:
        election, sync = busiest_midpoint(spark, inputs)
    numbered = LG.number_archives(inputs.feed_archives, inputs.sync_ledger)
    target = numbered.where((F.col("election") == election) & (F.col("sync") == sync))
    # One archive: resolve its path first so the scan reads only that row group.
    found = target.select("path").first()
    if found is None:
        return spark.createDataFrame([], "path string, election string, sync bigint, position int, "
                                     "area_id int, booth_id int, candidate_id int, vote_type int, "
                                     "votes int")
    archive = inputs.feed_archives.where(F.col("path") == found.path)
    snapshots = parse_documents(with_area_word(archive, inputs.elections))
    votes = FL.all_votes(snapshots.where(F.col("accepted")))
    return (votes.join(target.select("path", "sync"), "path")
            .select("path", "election", "sync", "position", "area_id", "booth_id",
                    "candidate_id", "vote_type", "votes"))


def jdbc_publish(spark: SparkSession, folder: str, url: str | None = None,
                 properties: dict | None = None) -> DataFrame:
    """Setup and results runs, then every election's tables delivered to a database and read back.

    Per election e: e_results, e_booths, e_candidates, e_parties and e_<area
    word>s. Without a url, an in-memory embedded Derby database private to
    this process is used. Returns the results tables as read back.
    """
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "jdbc")
    # Results first, so the results tables carry the sync numbers a results load gives.
    parsed = LD.parsed_archives(inputs.feed_archives, inputs.elections)
    for mode in ("results", "setup"):
        LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, mode, parsed=parsed)
    if url is None:
        url = f"jdbc:derby:memory:tallyroom_{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    words = (_named(inputs).join(inputs.elections.select("election", "area_word"), "election", "left")
             .select("election", F.coalesce("area_word", F.lit(DEFAULT_AREA_WORD)))).collect()

    def publish(election: str, word: str) -> None:
        tables = {name: wh.current(name).where(F.col("election") == election).drop("election")
                  for name in ("results", "booths", "candidates", "parties", "areas")}
        tables[f"{word}s"] = tables.pop("areas").withColumnsRenamed({"area_id": f"{word}_id", "area": word})
        J.deliver({f"{election}_{name}": df for name, df in tables.items()}, url, properties)

    LD.in_parallel([lambda e=e, w=w: publish(e, w) for e, w in words])
    layout = StructType([f for f in RESULTS if f.name != "election"])
    back = [J.read_table(spark, url, f"{e}_results", layout, "booth_id", properties)
            .select(F.lit(e).alias("election"), "*") for e, _ in words]
    return reduce(DataFrame.unionByName, back)


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every landed archive, with the first failing reason; keep the rejected ones apart."""
    inputs = read_feed_inputs(spark, folder)
    return LD.validate(Warehouse(spark, shared_folder(spark, "validation")), inputs.feed_archives, inputs.elections)


def sync_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Number every landed archive and append its row to the stored ledger; the rows appended."""
    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "ledger")
    return LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, "record").ledger_rows().drop("mode")


def snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted feed document kept unpacked under its election and sync, equal ones once."""
    inputs = read_feed_inputs(spark, folder)
    store = DocumentStore(spark, shared_folder(spark, "documents"))
    store.add(inputs.feed_archives, inputs.elections, inputs.sync_ledger)
    return store.contents()


def stream_results(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archives applied as a stream of results loads; the results state at the end."""
    from tallyroom.streaming import results_stream as RS

    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "stream")
    query = RS.start_results_stream(spark, RS.archive_table_stream(spark, folder),
                                    inputs.elections, wh, wh.root + "/_stream_checkpoint")
    query.awaitTermination()
    return wh.current("results")


def stream_booth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Setup run, then archives streamed in, each batch refreshing the booths it touches."""
    from tallyroom.streaming import live_summary as LS
    from tallyroom.streaming.results_stream import archive_table_stream

    inputs = read_feed_inputs(spark, folder)
    wh = seeded_warehouse(spark, inputs, "live")
    LD.run_load(spark, wh, inputs.feed_archives, inputs.elections, "setup")

    def label(results: DataFrame) -> DataFrame:
        return labelled(results, *[wh.current(table) for table in ("areas", "booths", "candidates")], vote_types(spark))

    query = LS.start_live_summary(spark, archive_table_stream(spark, folder), inputs.elections, inputs.stored_results,
                                  label, wh.root + "/live")
    query.awaitTermination()
    return LS.live_summary(spark, wh.root + "/live")
