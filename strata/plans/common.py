"""Shared run settings and layer builders for the ready-to-run jobs.

The jobs in ``strata.plans`` read the raw tables from a data folder (one
``<table>.parquet`` per table) and build the layers they need.  Run identities
and clocks are fixed here so every job is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.context import RunContext
from strata.operators.cdc import current_state, require_fields
from strata.operators.ingest import to_bronze
from strata.sources import tables

UTC = dt.timezone.utc

# The single full Bronze load that current-state reports start from.
FULL_LOAD = RunContext.at("bronze-1", "2024-06-30T00:00:00Z")
# The daily Gold run that snapshot reports read.
GOLD_RUN = RunContext.at("gold-20240515", "2024-05-15T06:00:00Z", "2024-05-15")
SNAPSHOT_DAY = dt.date(2024, 5, 15)
# Reference time for "hours since" figures of the run log.
REPORT_TIME = dt.datetime(2024, 6, 30, tzinfo=UTC)


def full_bronze(spark: SparkSession, data_dir: str, run: RunContext = FULL_LOAD) -> DataFrame:
    """All of the change feed as Bronze rows of one load (not written)."""
    return to_bronze(tables.change_feed(spark, data_dir), run)


def valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with a user and an event type: the rows resolution uses."""
    return require_fields(full_bronze(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, extra_columns=()) -> DataFrame:
    """Current state of the whole feed, optionally with payload extras (not written)."""
    return current_state(full_bronze(spark, data_dir), extra_columns)
