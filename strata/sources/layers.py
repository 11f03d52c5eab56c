"""Layer folders on any file system Spark reaches: Parquet and JSON Lines.

Bronze is append-only; Silver is partitioned by event type and date and
rewritten per partition; Gold keeps one partition per snapshot day; the audit
log is appended as JSON Lines; the quality report is replaced as one JSON file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.hashing import packed_hash, unpacked_hash

#: Half of a layer's bytes are hashes as hex text, which Spark's default codec can't make smaller.
COMPRESSION = "zstd"
#: Columns that hold such hashes.
HASHES = ("pk", "feature_hash", "last_feature_hash")


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet layer; partition columns are recovered from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows; Spark sees that when it plans, so what is built on it needs no jobs."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)


def read_layer_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a layer, or an empty typed frame when the folder does not exist yet.

    Only a missing folder counts as a first run; any other read error
    propagates, so a damaged layer never triggers a silent full reload.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing now
        return df
    except AnalysisException as error:
        if is_missing_path(error):
            return empty_frame(spark, schema)
        raise


def read_json_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_layer_or_empty``, for layers kept as JSON Lines."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return empty_frame(spark, schema)
        raise


def append_layer(df: DataFrame, path: str) -> None:
    """Append compressed Parquet; history is never rewritten."""
    df.write.mode("append").option("compression", COMPRESSION).parquet(path)


def rebalanced(df: DataFrame, *by: str) -> DataFrame:
    """Rows dealt anew by some columns, in tasks of even size; hashes travel as bytes."""
    hashes = [c for c, kind in df.dtypes if c in HASHES and c not in by and kind == "string"]
    slim = df.withColumns({c: packed_hash(c) for c in hashes}).hint("rebalance", *by)
    return slim.withColumns({c: unpacked_hash(c) for c in hashes})


DEFAULT_FILES_PER_PARTITION = 8


def cluster_for_write(
    df: DataFrame,
    by: Sequence[str],
    spread_by: str | None = None,
    files_per_partition: int = DEFAULT_FILES_PER_PARTITION,
) -> DataFrame:
    """Arrange rows so a partitioned write makes few, large files.

    With ``spread_by`` rows are rebalanced on the partition columns: adaptive
    execution merges small output partitions and splits a skewed one (a hot
    day) across several tasks, so neither tiny files nor a straggler task
    appear.  Without adaptive execution a hash of ``spread_by`` modulo
    ``files_per_partition`` is added to the shuffle key instead.  Without
    ``spread_by`` no shuffle happens and each task writes its rows partition by
    partition (best when there are few partition values, e.g. one snapshot day).
    """
    if not by:
        return df
    if spread_by is not None:
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true"
        if adaptive:
            return rebalanced(df, *by)
        salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in by], salt)
    return df.sortWithinPartitions(*by)


def overwrite_partitions(
    df: DataFrame, path: str, by: Sequence[str], spread_by: str | None = None
) -> None:
    """Replace only the partitions present in ``df``; others are left alone."""
    (
        cluster_for_write(df, by, spread_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_layer(
    df: DataFrame, path: str, by: Sequence[str] = (), spread_by: str | None = None
) -> None:
    """Replace a whole layer, leaving no row of an earlier state."""
    writer = cluster_for_write(df, by, spread_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).option("compression", COMPRESSION)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str, as_of=None, column: str = "training_date") -> None:
    """Replace only the snapshot days present in ``df`` (stamping ``as_of`` if given)."""
    if as_of is not None:
        df = df.withColumn(column, F.lit(as_of))
    overwrite_partitions(df, path, [column])


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append records as JSON Lines (audit log)."""
    df.write.mode("append").json(path)


def replace_single_json(df: DataFrame, path: str) -> None:
    """Replace a small report with a folder holding exactly one JSON part file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def append_audit_log(record: DataFrame, path: str) -> None:
    """Append run records to the JSON Lines audit log; earlier records are kept."""
    append_json_lines(record, path)


def write_quality_report(report: DataFrame, path: str) -> None:
    """Replace the quality report with one JSON file."""
    replace_single_json(report, path)
