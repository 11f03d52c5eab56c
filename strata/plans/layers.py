"""The layer jobs: Bronze ingest, Silver rebuild, quality report, Gold features.

Each job reads its input layer, runs one declarative plan and writes its output
layer; only scalars (the incremental mark, observed row counts) reach the
driver.  Jobs take folders as arguments, so the same code runs against any file
system Spark can reach.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.context import RunContext
from strata.functions.times import parse_utc_time
from strata.operators import audit as audit_ops
from strata.operators.cdc import current_state
from strata.operators.features import user_features
from strata.operators.ingest import high_water_mark, newer_than_mark, not_already_ingested, to_bronze
from strata.operators.quality import quality_summary, schema_fits
from strata.sources import catalog, layers

DATABASE = "analytics"
BRONZE_TABLE = "bronze_user_events"
SILVER_TABLE = "silver_user_events"
GOLD_TABLE = "gold_user_features"

# Incremental mark kinds for Bronze ingest.
MARK_ON_CHANGE_TIME = "updated_at"
MARK_ON_EVENT_TIME = "event_time"


@dataclass(frozen=True)
class LayerPaths:
    """Folders of all layers under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/user_events"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/user_events"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/user_features"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/gold_runs"

    @property
    def quality(self) -> str:
        return f"{self.root}/reports/quality"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def run_log(self) -> str:
        return f"{self.root}/audit/ingest_runs"

    @property
    def database(self) -> str:
        return f"{self.root}/catalog"


def register_layer(spark: SparkSession, paths: LayerPaths, name: str, path: str, partitions=()) -> str:
    return catalog.register_table(
        spark, DATABASE, name, path, partition_columns=partitions, database_location=paths.database
    )


# --- Bronze ---------------------------------------------------------------------------


def _mark_column(mark_on: str):
    if mark_on == MARK_ON_EVENT_TIME:
        return parse_utc_time("timestamp")
    return F.col("updated_at")


def bronze_ingest(
    spark: SparkSession,
    raw: DataFrame,
    paths: LayerPaths,
    run: RunContext,
    mark_on: str | None = MARK_ON_CHANGE_TIME,
    lookback: dt.timedelta | None = None,
    register: bool = True,
) -> DataFrame:
    """Append one incremental batch of raw change records to Bronze.

    The mark is the greatest time already in Bronze (on change time by default,
    or on event time); a missing Bronze means a first, full load.  With a
    ``lookback`` the batch reaches back below the mark and exact payloads
    already in Bronze are skipped, so stragglers get in and nothing is appended
    twice.  Returns the rows this run appended, read back from Bronze.
    """
    existing = layers.read_layer_or_empty(spark, paths.bronze, schemas.BRONZE)
    mark = high_water_mark(existing, _mark_column(mark_on)) if mark_on else None
    records = to_bronze(raw, run)
    if mark_on == MARK_ON_EVENT_TIME:
        batch = newer_than_mark(records, parse_utc_time("timestamp"), mark, lookback)
    elif mark_on:
        batch = newer_than_mark(records, "updated_at", mark, lookback)
    else:
        batch = records
    if lookback is not None and mark is not None:
        batch = not_already_ingested(batch, existing, since=mark - lookback)
    layers.append_layer(batch, paths.bronze)
    if register:
        register_layer(spark, paths, BRONZE_TABLE, paths.bronze)
    return layers.read_layer(spark, paths.bronze, schemas.BRONZE).where(F.col("run_id") == run.run_id)


# --- Silver ---------------------------------------------------------------------------


def silver_rebuild(spark: SparkSession, paths: LayerPaths, register: bool = True) -> DataFrame:
    """Rebuild Silver from all of Bronze, replacing the whole layer.

    A full overwrite (not a per-partition one) guarantees that partitions
    emptied by deletes disappear.  Returns Silver read back.
    """
    bronze = layers.read_layer(spark, paths.bronze, schemas.BRONZE)
    silver = current_state(bronze)
    layers.overwrite_layer(silver, paths.silver, schemas.SILVER_PARTITIONS, spread_by="pk")
    if register:
        register_layer(spark, paths, SILVER_TABLE, paths.silver, schemas.SILVER_PARTITIONS)
    return read_silver(spark, paths)


def read_silver(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Silver as written.  Partition folders don't tell empty event types from NULL, which Silver never has."""
    silver = layers.read_layer(spark, paths.silver, schemas.SILVER)
    return silver.withColumn("event_type", F.coalesce("event_type", F.lit(""))).select(
        *[f.name for f in schemas.SILVER.fields]
    )


# --- Quality --------------------------------------------------------------------------


def quality_report(
    spark: SparkSession, paths: LayerPaths, expected_schemas: DataFrame, run: RunContext
) -> DataFrame:
    """Profile Silver and replace the report with one JSON file.

    A failed check is reported, never raised.  Returns the report read back.
    """
    silver = read_silver(spark, paths)
    stored = spark.read.parquet(paths.silver).schema  # as written, partition columns inferred
    ok = schema_fits(spark, "silver", stored, expected_schemas)
    report = quality_summary(silver, run.run_ts_text, schema_ok=ok)
    layers.replace_single_json(report, paths.quality)
    return spark.read.schema(schemas.QUALITY).json(paths.quality)


# --- Gold -----------------------------------------------------------------------------


def gold_features(
    spark: SparkSession,
    paths: LayerPaths,
    run: RunContext,
    job_name: str = "gold_user_features",
    register: bool = True,
) -> DataFrame:
    """Write the Gold snapshot for ``run.as_of`` and append its audit record.

    Rows in, rows out and the latest event time are observed during the single
    write, so Silver is scanned once.  A same-day rerun replaces only that day.
    A failure appends a FAILED record and re-raises.
    """
    silver = read_silver(spark, paths)
    seen = Observation("silver_in")
    written = Observation("gold_out")
    observed = silver.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("event_timestamp")).alias("max_ts")
    )
    gold = user_features(observed, run.as_of).observe(written, F.count(F.lit(1)).alias("rows"))
    try:
        layers.write_snapshot(gold, paths.gold)
        rows_in = seen.get["rows"]
        max_ts = seen.get["max_ts"]
        rows_out = written.get["rows"]
    except Exception:
        failed = audit_ops.audit_record(spark, run, job_name, None, None, None, audit_ops.FAILED)
        layers.append_json_lines(failed, paths.audit)
        raise
    record = audit_ops.audit_record(spark, run, job_name, rows_in, rows_out, max_ts)
    layers.append_json_lines(record, paths.audit)
    if register:
        register_layer(spark, paths, GOLD_TABLE, paths.gold, ("training_date",))
    return read_gold(spark, paths, run.as_of)


def read_gold(spark: SparkSession, paths: LayerPaths, as_of: dt.date | None = None) -> DataFrame:
    gold = layers.read_layer(spark, paths.gold, schemas.GOLD).select(
        *[f.name for f in schemas.GOLD.fields]
    )
    if as_of is not None:
        gold = gold.where(F.col("training_date") == F.lit(as_of))
    return gold


def read_audit(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return spark.read.schema(schemas.AUDIT).json(paths.audit)


# --- Whole run ------------------------------------------------------------------------


class QualityGateError(RuntimeError):
    """Raised when gating is on and the quality report did not pass."""


def daily_run(
    spark: SparkSession,
    raw: DataFrame,
    expected_schemas: DataFrame,
    paths: LayerPaths,
    run: RunContext,
    gate_on_quality: bool = False,
) -> DataFrame:
    """Bronze ingest, Silver rebuild, quality report, then Gold and its audit.

    With ``gate_on_quality`` a failed report stops the run before Gold.
    Returns the Gold rows of ``run.as_of``.
    """
    bronze_ingest(spark, raw, paths, run)
    silver_rebuild(spark, paths)
    report = quality_report(spark, paths, expected_schemas, run)
    if gate_on_quality and not report.first()["passed"]:
        raise QualityGateError(f"quality report of run {run.run_id} did not pass")
    return gold_features(spark, paths, run)
