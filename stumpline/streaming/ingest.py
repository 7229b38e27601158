"""Continuous ingest and the raw change feed.

* :func:`start_raw_ingest` reads landings as a stream (a folder of landed
  records, or a folder of JSON files), keeps names ending in ``.json``, and
  appends each new name's earliest landing to the raw table when it is a
  valid document.  The table remembers the names of malformed files too, so
  a file rewritten later under a known name is not read again, and files
  already present at the first start are loaded by the first trigger.
* :func:`start_change_feed` follows the log of the raw table's loads from the
  first one and hands each micro-batch of new raw rows to a consumer exactly
  once: rows already delivered (recorded in the consumer's own log) are removed
  from a batch before the consumer sees it, so neither a replayed batch nor a
  new checkpoint delivers a row twice.  A load's rows come when it has finished;
  merging the table's parts gives no new rows.
* :func:`start_staging_refresh` and :func:`start_warehouse_refresh` are the two
  consumers: one replaces the staging tables with each micro-batch, the other
  also loads it into the warehouse.  The ``run_`` forms stop when all pending
  rows are through.

Each finished load notes its stream's checkpoint and batch, so a replayed batch
is loaded once and leaves alone what bulk loads and other streams have brought
in meanwhile.  Triggers with no new rows write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from stumpline import schemas
from stumpline.operators.lookups import small_lookup
from stumpline.plans import staging, warehouse
from stumpline.sources import documents, landing
from stumpline.sources.commits import Load, TableLog

DELIVERED = schemas.struct(("filename", StringType()))

#: A stream's checkpoint and the number of its batch.
Batch = tuple[str, int]


def _batch(spark: SparkSession, number: int) -> Batch | None:
    """The running stream's checkpoint id and batch; None outside a stream."""
    owner = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return (owner, number) if owner else None


def _known_among(log: DataFrame, batch: DataFrame) -> DataFrame:
    """File names of ``log`` that also occur in ``batch``.

    The log grows with every file ever seen; filtering it by the batch's own
    names (broadcast when they are checked to be small) keeps it from being
    shuffled on every trigger.
    """
    names = small_lookup(batch.select("filename").distinct())
    return log.select("filename").join(names, "filename", "left_semi")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------------ ingest

def ingest_batch(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Append one micro-batch of landings to the raw table (once per batch of a stream)."""
    spark = batch.sparkSession
    candidates = batch.where(landing.is_json_name("filename"))
    if candidates.isEmpty():
        return

    def work(load: Load) -> None:
        # Names that a bulk load brought in, or found malformed, are known too.
        known = load.read(documents.RAW_TABLE, schemas.RAW_STORED)
        counts = documents.load_first_landings(load, candidates, _known_among(known, candidates))
        if counts["large"]:
            documents.check_large(counts["firsts"])

    TableLog(spark, raw_path).run(work, _batch(spark, batch_id))


def landing_stream(spark: SparkSession, folder: str, source: str = "records", glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landings under ``folder`` as a stream: landed-record Parquet files or raw JSON files.

    ``glob`` limits which files are read (default: every ``*.parquet`` file
    for landed records, every file for raw JSON).
    """
    if source == "records":
        return landing.stream_landed_records(spark, folder, glob or "*.parquet", max_files_per_trigger)
    if source == "files":
        return landing.stream_landing_folder(spark, folder, glob, max_files_per_trigger)
    raise ValueError(f"source must be 'records' or 'files', not {source!r}")


def start_raw_ingest(spark: SparkSession, folder: str, raw_path: str, checkpoint: str,
                     source: str = "records", glob: str | None = None, available_now: bool = True,
                     interval: str = "1 minute", max_files_per_trigger: int | None = None):
    """Start the continuous ingest of ``folder`` into the raw table; returns the running query."""
    stream = landing_stream(spark, folder, source, glob, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, raw_path)))
    return _trigger(writer, available_now, interval).start()


def run_raw_ingest(spark: SparkSession, folder: str, raw_path: str, checkpoint: str, **kw) -> None:
    """Run the ingest until every landing now present is processed (``availableNow``)."""
    query = start_raw_ingest(spark, folder, raw_path, checkpoint, available_now=True, **kw)
    query.awaitTermination()


# ------------------------------------------------------------- change feed

def pending_rows(spark: SparkSession, raw_path: str, delivered_path: str) -> DataFrame:
    """Raw rows not yet delivered to the consumer, without consuming them."""
    delivered = TableLog(spark, delivered_path).read("delivered", DELIVERED)
    return documents.read_raw(spark, raw_path).join(delivered, "filename", "left_anti")


def start_change_feed(spark: SparkSession, raw_path: str, checkpoint: str, delivered_path: str,
                      consumer: Callable[[DataFrame, Batch], None], available_now: bool = True,
                      interval: str = "1 minute", max_loads_per_trigger: int | None = None):
    """Stream new raw rows to ``consumer(rows, batch)``, each row exactly once.

    A consumer that fails, or whose driver does, gets the same rows again under
    the same ``batch``; it should load them with :meth:`TableLog.run`.
    """
    raw, log = TableLog(spark, raw_path), TableLog(spark, delivered_path)

    def deliver(loads: DataFrame, number: int) -> None:
        batch = _batch(spark, number)

        def work(load: Load) -> None:
            parts = [p for r in loads.select(F.col("news")[documents.RAW_TABLE].alias("parts")).collect() for p in r.parts or []]
            fresh = documents.documents_in(raw.read_parts(parts, schemas.RAW_STORED))
            delivered = _known_among(load.read("delivered", DELIVERED), fresh)
            # Finished parts never change, so documents are read from them each time and not kept in memory.
            rows = fresh.join(delivered, "filename", "left_anti")
            if not rows.select("filename").isEmpty():
                consumer(rows, batch)
                load.add("delivered", rows.select("filename"))

        log.run(work, batch)

    writer = raw.news(max_loads_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver)
    return _trigger(writer, available_now, interval).start()


def consume_change_feed(spark: SparkSession, raw_path: str, checkpoint: str, sink_path: str) -> DataFrame:
    """Deliver all pending raw rows into a table at ``sink_path`` and return everything delivered."""
    sink = TableLog(spark, sink_path)

    def keep(rows: DataFrame, batch: Batch) -> None:
        sink.run(lambda load: load.add("rows", rows), batch)

    start_change_feed(spark, raw_path, checkpoint, f"{sink_path}_delivered", keep).awaitTermination()
    return sink.read("rows", schemas.RAW_DATA)


# -------------------------------------------------------------- consumers

def start_staging_refresh(spark: SparkSession, raw_path: str, powerplay_defaults: DataFrame, staging_root: str,
                          checkpoint: str, on_refresh: Callable[[dict[str, int]], None] | None = None,
                          available_now: bool = False, interval: str = "1 minute",
                          max_loads_per_trigger: int | None = None):
    """Each micro-batch of new raw rows replaces the staging tables (incremental rules); returns the running query.

    ``on_refresh`` gets the staged row counts of every micro-batch.
    """

    def refresh(rows: DataFrame, batch: Batch) -> None:
        counts = staging.refresh_staging(rows, powerplay_defaults, staging_root, staging.INCREMENTAL)
        if on_refresh:
            on_refresh(counts)

    return start_change_feed(spark, raw_path, checkpoint, f"{staging_root.rstrip('/')}_delivered", refresh,
                             available_now, interval, max_loads_per_trigger)


def run_staging_refresh(spark: SparkSession, raw_path: str, powerplay_defaults: DataFrame, staging_root: str,
                        checkpoint: str) -> dict[str, int]:
    """Stage all pending raw rows, then stop; the staged row counts of the last micro-batch."""
    last: dict[str, int] = {}
    start_staging_refresh(spark, raw_path, powerplay_defaults, staging_root, checkpoint, last.update,
                          available_now=True).awaitTermination()
    return last


def start_warehouse_refresh(spark: SparkSession, raw_path: str, powerplay_defaults: DataFrame,
                            wh: warehouse.Warehouse, staging_root: str, checkpoint: str,
                            available_now: bool = False, interval: str = "1 minute",
                            max_loads_per_trigger: int | None = None):
    """Each micro-batch of new raw rows is staged and loaded into ``wh``; returns the running query.

    A batch that broke off is loaded as a new one on what other loads have left
    meanwhile.
    """

    def load(rows: DataFrame, batch: Batch) -> None:
        warehouse.warehouse_incremental_load(wh, rows, powerplay_defaults, staging_root, batch)

    return start_change_feed(spark, raw_path, checkpoint, f"{wh.root.rstrip('/')}_delivered", load, available_now,
                             interval, max_loads_per_trigger)


def begin_after_build(spark: SparkSession, raw_path: str, wh: warehouse.Warehouse) -> None:
    """Take the raw table's present documents as loaded, as they are after a batch build, so that a refresh starts with later ones."""
    log = TableLog(spark, f"{wh.root.rstrip('/')}_delivered")
    log.run(lambda load: load.add("delivered", documents.read_raw(spark, raw_path).select("filename")
                                  .join(load.read("delivered", DELIVERED), "filename", "left_anti")))


def run_warehouse_refresh(spark: SparkSession, raw_path: str, powerplay_defaults: DataFrame,
                          wh: warehouse.Warehouse, staging_root: str, checkpoint: str) -> None:
    """Load all pending raw rows into ``wh``, then stop."""
    start_warehouse_refresh(spark, raw_path, powerplay_defaults, wh, staging_root, checkpoint,
                            available_now=True).awaitTermination()
