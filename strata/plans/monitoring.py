"""Monitoring jobs over the raw change feed and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import approx, monitoring, quality
from strata.plans import common
from strata.sources import tables


def file_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows by change kind, invalid rows and change-time range."""
    return monitoring.file_ingest_stats(tables.change_feed(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day and delay band: rows, and rows at or below the previous mark."""
    return monitoring.late_change_report(tables.change_feed(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: exact p50, p95 and maximum delivery lag."""
    return monitoring.arrival_lag_by_day(tables.change_feed(spark, data_dir))


def exact_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, with copies, files and arrival range."""
    return monitoring.exact_redeliveries(tables.change_feed(spark, data_dir))


def pk_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys with more than one distinct inserted payload, for key review."""
    return monitoring.pk_collisions(common.valid_changes(spark, data_dir))


def quality_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-rule counts and exact repeats per landing day."""
    return quality.quality_by_landing_day(tables.change_feed(spark, data_dir))


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job of the run log: successes, failures, unfinished runs, last success, duration."""
    return monitoring.run_history_summary(tables.ingest_runs(spark, data_dir), common.REPORT_TIME)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw event type: rows and keys from raw records through Bronze to Silver."""
    return monitoring.layer_reconciliation(tables.change_feed(spark, data_dir), common.full_bronze(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: rows and approximate p50/p90/p99 lag from change to landing."""
    return approx.approx_lag_quantiles(tables.change_feed(spark, data_dir))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users producing at least 1% of change records, such as bots."""
    feed = tables.change_feed(spark, data_dir)
    total = feed.where(F.col("user_id").isNotNull()).count()
    return approx.heavy_hitters(feed, total)
