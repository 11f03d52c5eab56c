"""Make layer folders queryable by name.

Tables are external: dropping one never deletes data.  Partitioned tables get
their partitions recovered after every write, otherwise a fresh table reads as
empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{clause}")


def _current_location(spark: SparkSession, qualified: str) -> str | None:
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(qualified)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"].rstrip("/")
    return None


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    partition_columns: Sequence[str] = (),
    database_location: str | None = None,
) -> str:
    """Idempotently create ``database.name`` over ``path``.

    Registering the same folder again changes nothing; registering a different
    folder re-points the name (the old data is untouched).  Partitions are
    recovered so rows written so far are visible.
    """
    ensure_database(spark, database, database_location)
    qualified = f"{database}.{name}"
    current = _current_location(spark, qualified)
    wanted = path.rstrip("/")
    if current is not None and not _same_location(current, wanted):
        spark.sql(f"DROP TABLE {_quote(qualified)}")
        current = None
    if current is None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(qualified)} USING PARQUET LOCATION '{wanted}'"
        )
    if partition_columns:
        spark.catalog.recoverPartitions(qualified)
    else:
        spark.catalog.refreshTable(qualified)
    return qualified


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file:", "").replace("///", "/").rstrip("/")

    return norm(a) == norm(b)


def refresh_partitions(spark: SparkSession, qualified: str) -> None:
    """Make partitions written since registration visible."""
    spark.catalog.recoverPartitions(qualified)


def register_partitioned_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    partition_columns: Sequence[str],
    database_location: str | None = None,
) -> str:
    """Register a partitioned layer and recover its partitions so all rows are visible."""
    return register_table(spark, database, name, path, partition_columns, database_location)
