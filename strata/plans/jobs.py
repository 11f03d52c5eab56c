"""Layer jobs over a data folder: ingest, current state, features, checks.

Each function takes ``(spark, data_dir)``, writes its layers into a fresh
folder under the cluster's shared checkpoint root and returns what it wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.context import RunContext
from strata.functions.hashing import packed_hash, unpacked_hash
from strata.operators import quality as quality_ops
from strata.operators.cdc import HASHES
from strata.operators.ingest import to_bronze
from strata.operators.validation import split_valid
from strata.plans import common
from strata.plans import layers as jobs
from strata.plans.layers import LayerPaths
from strata.sources import layers, tables
from strata.sources.versions import VersionedLayer
from strata.sources.workspace import new_workspace

UTC = dt.timezone.utc

# Two incremental Bronze runs: files landed before the cut, then the rest.
INCREMENT_CUT = dt.datetime(2024, 4, 15, tzinfo=UTC)
RUN_A = RunContext.at("bronze-A", "2024-04-15T00:00:00Z")
RUN_B = RunContext.at("bronze-B", "2024-06-30T00:00:00Z")
STRAGGLER_LOOKBACK = dt.timedelta(days=3)
RESUME_RUN = RunContext.at("resume-1", "2024-06-30T00:00:00Z")
JSON_RUN = RunContext.at("json-1", "2024-06-30T00:00:00Z")
DAILY_RUN = RunContext.at("daily-20240515", "2024-05-15T06:00:00Z", "2024-05-15")

PREVIEW_DAY_TYPE = ("click", dt.date(2024, 3, 17))


def _paths(spark: SparkSession, name: str) -> LayerPaths:
    return LayerPaths(new_workspace(spark, name))


def _two_runs(spark: SparkSession, data_dir: str, name: str, **run_b_options) -> tuple[LayerPaths, DataFrame]:
    feed = tables.change_feed(spark, data_dir)
    paths = _paths(spark, name)
    arrived = F.col("arrived_at")
    jobs.bronze_ingest(spark, feed.where(arrived < F.lit(INCREMENT_CUT)), paths, RUN_A)
    appended_b = jobs.bronze_ingest(spark, feed.where(arrived >= F.lit(INCREMENT_CUT)), paths, RUN_B, **run_b_options)
    return paths, appended_b


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental Bronze runs; the second keeps changes after the change-time mark."""
    paths, _ = _two_runs(spark, data_dir, "bronze_ingest")
    return layers.read_layer(spark, paths.bronze, schemas.BRONZE)


def bronze_ingest_event_time_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental Bronze runs with the mark on event time instead of change time.

    Late updates and deletes of older events, rows exactly at the mark and rows
    with an unreadable event time are not taken up by the second run.
    """
    paths, _ = _two_runs(spark, data_dir, "bronze_event_time_mark", mark_on=jobs.MARK_ON_EVENT_TIME)
    return layers.read_layer(spark, paths.bronze, schemas.BRONZE)


def bronze_ingest_rerun_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second Bronze run with a 3-day lookback below the mark; returns the rows it appended.

    Stragglers at or below the mark get in, and payloads already in Bronze are
    skipped, so running the same run again appends nothing.
    """
    _, appended = _two_runs(spark, data_dir, "bronze_rerun_safe", lookback=STRAGGLER_LOOKBACK)
    return appended


def taken_up_files(earlier_runs: DataFrame) -> DataFrame:
    """Files that the successful Bronze runs of a run log took up."""
    ok = (F.col("job_name") == "bronze_ingest") & (F.col("status") == "SUCCESS")
    return earlier_runs.where(ok).select(F.explode("files").alias("batch_file")).distinct()


def resume_ingest(
    spark: SparkSession, feed: DataFrame, earlier_runs: DataFrame, paths: LayerPaths, run: RunContext
) -> DataFrame:
    """Take up exactly the landed files that no successful earlier run took up.

    Files listed only by failed or unfinished runs are taken up again, unless they are in Bronze: a run's
    rows appear there all at once.  The run is then recorded in the run log, with its files.  Repeating
    it, or starting it again after a stop, appends nothing twice.  Returns the rows this run appended.
    """
    bronze = VersionedLayer(spark, paths.bronze, schemas.BRONZE)
    if not bronze.has(run.run_id):
        done = taken_up_files(earlier_runs).union(bronze.read().select("batch_file")).distinct()
        bronze.append(to_bronze(feed.join(done, "batch_file", "left_anti"), run), run.run_id)
    appended = bronze.read_commit(run.run_id)
    own_log = layers.read_layer_or_empty(spark, paths.run_log, schemas.INGEST_RUNS)
    if own_log.where(F.col("run_id") == run.run_id).isEmpty():
        run_ts = F.lit(run.run_ts).cast("timestamp")
        rows = F.count(F.lit(1))
        files = F.array_sort(F.collect_set("batch_file"))
        record = appended.agg(rows.alias("rows_in"), rows.alias("rows_out"), files.alias("files")).withColumns(
            {
                "run_id": F.lit(run.run_id),
                "job_name": F.lit("bronze_ingest"),
                "started_at": run_ts,
                "finished_at": run_ts,
                "status": F.lit("SUCCESS"),
                "high_water_mark": F.lit(None).cast("string"),
                "as_of": F.lit(None).cast("date"),
            }
        )
        layers.append_layer(record.select(*schemas.INGEST_RUNS.names), paths.run_log)
    return appended


def bronze_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart Bronze ingestion from the run log; returns the rows the restart appended."""
    paths = _paths(spark, "bronze_resume")
    return resume_ingest(
        spark, tables.change_feed(spark, data_dir), tables.ingest_runs(spark, data_dir), paths, RESUME_RUN
    )


def _built_silver(spark: SparkSession, data_dir: str, name: str) -> LayerPaths:
    paths = _paths(spark, name)
    jobs.bronze_ingest(spark, tables.change_feed(spark, data_dir), paths, common.FULL_LOAD)
    jobs.silver_rebuild(spark, paths)
    return paths


def silver_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the whole feed, then Silver written partitioned by type and date."""
    paths = _built_silver(spark, data_dir, "silver_current_state")
    return jobs.read_silver(spark, paths)


def events_by_type_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Silver rows of one event type on one day, reading only that partition."""
    paths = _built_silver(spark, data_dir, "events_by_type_and_date")
    event_type, day = PREVIEW_DAY_TYPE
    return jobs.read_silver(spark, paths).where(
        (F.col("event_type") == event_type) & (F.col("event_date") == F.lit(day))
    )


def gold_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from the whole feed, then the 2024-05-15 Gold snapshot and its audit record."""
    paths = _built_silver(spark, data_dir, "gold_user_features")
    return jobs.gold_features(spark, paths, common.GOLD_RUN)


def gold_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of the 2024-05-15 Gold run."""
    paths = _built_silver(spark, data_dir, "gold_run_audit")
    jobs.gold_features(spark, paths, common.GOLD_RUN)
    return jobs.read_audit(spark, paths)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of current state, with schema fit against the expected layer schemas."""
    paths = _built_silver(spark, data_dir, "silver_quality_report")
    return jobs.quality_report(spark, paths, tables.layer_schemas(spark, data_dir), common.GOLD_RUN)


def daily_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, Silver, quality report, Gold and audit as one run; returns the Gold rows."""
    paths = _paths(spark, "daily_layer_run")
    return jobs.daily_run(
        spark, tables.change_feed(spark, data_dir), tables.layer_schemas(spark, data_dir), paths, DAILY_RUN
    )


def register_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register Bronze, Silver and Gold by name and report partitions and rows read by name."""
    paths = _built_silver(spark, data_dir, "register_layer_tables")
    jobs.gold_features(spark, paths, common.GOLD_RUN)
    layout = [
        (jobs.BRONZE_TABLE, []),
        (jobs.SILVER_TABLE, list(schemas.SILVER_PARTITIONS)),
        (jobs.GOLD_TABLE, ["training_date"]),
    ]
    rows = []
    for name, parts in layout:
        qualified = f"{jobs.DATABASE}.{name}"
        table = spark.table(qualified)
        n_parts = table.select(*parts).distinct().count() if parts else 0
        rows.append((name, parts, n_parts, table.count()))
    return spark.createDataFrame(
        rows, "table_name string, partition_columns array<string>, partitions bigint, rows bigint"
    )


def model_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten model-input Bronze rows with lineage columns, smallest fingerprints first."""
    bronze = common.full_bronze(spark, data_dir)
    return (
        bronze.where(F.col("model_input_flag"))
        .orderBy("feature_hash", "pk", "batch_file")
        .limit(10)
        .select("user_id", "event_type", "ingestion_ts", "model_input_flag", "inference_ts", "feature_hash")
    )


def compact_bronze(bronze: VersionedLayer, file_arrivals: DataFrame) -> None:
    """Remove exactly repeated change records from Bronze.

    One row per (pk, feature_hash) is kept: the copy from the earliest landed file, then the smallest
    file name.  Readers see the compacted copy once it is complete; a stop before leaves Bronze as it was.
    """
    # Broadcast, as a row for each file is little beside the records: these are then shuffled once only.
    keyed = bronze.read().join(F.broadcast(file_arrivals), "batch_file", "left").withColumns({c: packed_hash(c) for c in HASHES})
    others = [c for c in schemas.BRONZE.names if c not in HASHES]
    compacted = keyed.groupBy(*HASHES).agg(F.min_by(F.struct(*others), F.struct("arrived_at", "batch_file")).alias("r"))
    rows = compacted.select("r.*", *(unpacked_hash(c).alias(c) for c in HASHES))
    bronze.overwrite(rows, f"compaction of version {bronze.version}")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze of the whole feed, compacted to one row per distinct change record."""
    feed = tables.change_feed(spark, data_dir)
    bronze = VersionedLayer(spark, _paths(spark, "bronze_compaction").bronze, schemas.BRONZE)
    bronze.append(to_bronze(feed, common.FULL_LOAD), common.FULL_LOAD.run_id)
    compact_bronze(bronze, feed.groupBy("batch_file").agg(F.min("arrived_at").alias("arrived_at")))
    return bronze.read()


def change_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing raw records with every reason; passing records go on to Bronze."""
    feed = tables.change_feed(spark, data_dir)
    paths = _paths(spark, "change_feed_validation")
    passing, failing = split_valid(feed)
    failing.write.mode("append").parquet(f"{paths.quarantine}/records")
    layers.append_layer(to_bronze(passing, common.FULL_LOAD), paths.bronze)
    return spark.read.parquet(f"{paths.quarantine}/records").select(*feed.columns, "reasons")


def layer_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual layer schemas against the expected ones: missing, unexpected and retyped columns."""
    actual = None
    for layer, schema in schemas.LAYER_OUTPUT_SCHEMAS.items():
        part = quality_ops.schema_rows(spark, layer, schema)
        actual = part if actual is None else actual.unionByName(part)
    return quality_ops.schema_match(actual, tables.layer_schemas(spark, data_dir))
