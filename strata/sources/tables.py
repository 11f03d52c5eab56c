"""Input tables, read with declared schemas.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  Every
reader declares its schema so the scan reads only the named columns and a
changed producer type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change records as landed, one row per record."""
    return read_table(spark, data_dir, "change_feed", schemas.CHANGE_FEED)


def offline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records of devices that were offline; columns as in the change feed."""
    return read_table(spark, data_dir, "offline_changes", schemas.CHANGE_FEED)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed JSON files, one row per file with its whole text."""
    return read_table(spark, data_dir, "landing_files", schemas.LANDING_FILES)


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records of earlier job runs."""
    return read_table(spark, data_dir, "ingest_runs", schemas.INGEST_RUNS)


def layer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected layer schemas, one row per layer and column."""
    return read_table(spark, data_dir, "layer_schemas", schemas.LAYER_SCHEMAS)
