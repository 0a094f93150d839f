"""Streaming jobs over micro-batches, each safe to replay after a stop.

Every job uses ``foreachBatch`` with a checkpoint in the shared work folder. Writes are
made idempotent in two ways: a batch's result is staged as a numbered version (a
replayed batch finds it complete and reuses it), and appends to a shared table go
through an anti-join against what that table already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchcast.operators import cleaning, ingest, requests, trials, window
from launchcast.operators.bundles import SavedNetworks
from launchcast.plans.film_states import changed_features
from launchcast.spec import ITEM_FIELDS, RAW_COLUMNS
from launchcast.streaming.versioned import VersionedTable, exists

AS_OF = "2026-01-01"
PAIR = ["areaCd", "target_dt"]


def _start(stream: DataFrame, handler, run_dir: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option(
        "checkpointLocation", f"{run_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def stream_ingest_payloads(spark: SparkSession, payloads: DataFrame, raw_path: str,
                           run_dir: str, **kw) -> StreamingQuery:
    """Land each new (area, day) chart of a payload stream once into the raw table."""
    landed = VersionedTable(spark, f"{run_dir}/landed")

    def handle(batch: DataFrame, epoch: int) -> None:
        if not landed.has(epoch):
            stored = spark.read.parquet(raw_path)
            accepted = ingest.accepted_payload_rows(batch, stored)
            last = stored.agg(F.max("line_no")).first()[0] or 0
            landed.write(epoch, ingest.number_after(accepted, last).withColumn(
                "loaded_at", F.localtimestamp()))
        rows = landed.read(epoch)
        stored = spark.read.parquet(raw_path)
        fresh = rows.withColumn("target_dt", F.trim("date")).join(
            ingest.stored_pairs(stored).distinct(), PAIR, "left_anti")
        fresh.select(*RAW_COLUMNS).write.mode("append").parquet(raw_path)

    return _start(payloads, handle, run_dir, **kw)


def landed_rows(spark: SparkSession, run_dir: str) -> DataFrame | None:
    """Everything a payload stream has landed, in the ingest shape."""
    rows = VersionedTable(spark, f"{run_dir}/landed").all_versions()
    if rows is None:
        return None
    return rows.select("areaCd", "date", "item_no", *ITEM_FIELDS, "fetch_id")


def stream_score_requests(spark: SparkSession, request_stream: DataFrame, nets: SavedNetworks,
                          run_dir: str, as_of: str = AS_OF, **kw) -> StreamingQuery:
    """Score each request id once, from its earliest copy; later retries add nothing."""
    out = f"{run_dir}/forecasts"
    staged = VersionedTable(spark, f"{run_dir}/batches")

    def seen() -> DataFrame | None:
        return spark.read.parquet(out).select("request_id") if exists(spark, out) else None

    def handle(batch: DataFrame, epoch: int) -> None:
        if not staged.has(epoch):
            done = seen()
            fresh = batch if done is None else batch.join(done, "request_id", "left_anti")
            staged.write(epoch, requests.score_requests(fresh, nets, as_of))
        rows = staged.read(epoch)
        done = seen()
        new = rows if done is None else rows.join(done, "request_id", "left_anti")
        new.write.mode("append").parquet(out)

    return _start(request_stream, handle, run_dir, **kw)


def scored_requests(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.parquet(f"{run_dir}/forecasts")


def stream_window_features(spark: SparkSession, chart_stream: DataFrame, run_dir: str,
                           **kw) -> StreamingQuery:
    """Keep the feature table equal to a full rebuild while raw rows arrive.

    Each batch is summarised once, per film. Only films present in the batch are merged with their
    earlier summaries and upserted.
    """
    state = VersionedTable(spark, f"{run_dir}/state")
    table = VersionedTable(spark, f"{run_dir}/features")

    def handle(batch: DataFrame, epoch: int) -> None:
        if not table.has(epoch):
            state.write(epoch, window.film_state(batch))
            table.write(epoch, changed_features(state, epoch))

    return _start(chart_stream, handle, run_dir, **kw)


def maintained_features(spark: SparkSession, run_dir: str) -> DataFrame | None:
    return VersionedTable(spark, f"{run_dir}/features").newest("movieCd")


def stream_trial_monitor(spark: SparkSession, trial_stream: DataFrame, run_dir: str,
                         **kw) -> StreamingQuery:
    """Running best trial of every search stage as trial logs arrive."""
    state = VersionedTable(spark, f"{run_dir}/trials")
    table = VersionedTable(spark, f"{run_dir}/best")
    groups = ["search_id", "stage"]

    def handle(batch: DataFrame, epoch: int) -> None:
        if state.has(epoch) and table.has(epoch):
            return
        keys = batch.select(*trials.TRIAL).distinct()
        prev = state.latest_before(epoch)
        incoming = batch.select(*trials.TRIAL, *trials.LOGGED, "logged_at")
        if prev is None:
            new_state = trials.distinct_trials(incoming)
        else:
            touched = prev.join(keys, trials.TRIAL, "left_semi").unionByName(incoming)
            new_state = prev.join(keys, trials.TRIAL, "left_anti").unionByName(
                trials.distinct_trials(touched))
        state.write(epoch, new_state)
        affected = batch.select(*groups).distinct()
        current = state.read(epoch).join(affected, groups, "left_semi")
        best = trials.top_trials(current, 1).drop("rank")
        prev_best = table.latest_before(epoch)
        new_best = best if prev_best is None else prev_best.join(
            affected, groups, "left_anti").unionByName(best)
        table.write(epoch, new_best)

    return _start(trial_stream, handle, run_dir, **kw)


def best_trials(spark: SparkSession, run_dir: str) -> DataFrame | None:
    return VersionedTable(spark, f"{run_dir}/best").latest()


def stream_cleaning_funnel(spark: SparkSession, chart_stream: DataFrame, run_dir: str,
                           **kw) -> StreamingQuery:
    """Running rows per cleaning outcome (a stateful streaming aggregation)."""
    counts = cleaning.funnel_reasons(chart_stream).groupBy("reason").count()
    table = VersionedTable(spark, f"{run_dir}/counts")

    def handle(batch: DataFrame, epoch: int) -> None:
        table.write(epoch, batch)

    return _start(counts, handle, run_dir, mode="complete", **kw)


def funnel_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest running counts with all five outcomes, zero counts included."""
    reasons = spark.createDataFrame([(r,) for r in cleaning.REASONS], "reason string")
    latest = VersionedTable(spark, f"{run_dir}/counts").latest()
    if latest is None:
        return reasons.select("reason", F.lit(0).cast("long").alias("rows"))
    return reasons.join(latest, "reason", "left").select(
        "reason", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"))
