"""Streaming reports: window counts, per-user change counts, file figures, sessions.

Late records are never dropped.  Spark's state store remembers the keys and the
running counts.  Each micro-batch adds only what its new records make of the
report, so its work follows the new data however long the stream has run;
readers put these partial results together.  A partial result appears as a
whole or not at all, and a repeated micro-batch adds nothing twice.

On a long stream the state outgrows memory: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import schemas
from strata.functions.changes import INSERT
from strata.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, parse_utc_time
from strata.operators import monitoring, sessions
from strata.operators.cdc import require_fields
from strata.operators.ingest import bronze_columns
from strata.sources.layers import empty_frame
from strata.sources.versions import VersionedLayer
from strata.streaming.common import StreamPaths, change_file_stream, run_to_end

HOURLY = "window_start timestamp, event_type string, user_id string, records bigint"
SESSIONS = "user_id string, session_start timestamp, session_end timestamp, events bigint"
CHANGE_COUNTS = (
    "user_id string, inserts bigint, updates bigint, deletes bigint, other_ops bigint, last_change_at timestamp, epoch bigint"
)
#: With fewer partial results than this, putting them together ahead of readers isn't worth a write.
FEWEST_TO_FOLD = 16
ADAPTIVE = "spark.sql.adaptive.enabled"


class PartialResults:
    """A report as the partial results of its micro-batches; ``combine`` makes one of several.

    Once the later ones hold as many rows as the largest, all are replaced by one.  Every row is
    thus rewritten a few times at most, and readers find few folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, combine: Callable[[DataFrame], DataFrame]):
        kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.layer, self.combine = VersionedLayer(spark, path, kind), combine

    def read(self) -> DataFrame:
        return self.combine(self.layer.read())

    def add(self, part: DataFrame, epoch_id: int) -> None:
        label = f"epoch-{epoch_id:08d}"
        self.layer.append(part, label)
        rows = [s.rows for s in self.layer.stored()]
        if len(rows) >= FEWEST_TO_FOLD and sum(rows) >= 2 * max(rows):
            self.layer.overwrite(self.read(), f"all to {label}")


def counted_inserts(changes: DataFrame) -> DataFrame:
    """Valid inserts (NULL op counts as insert) with a parsed event time, one per key.

    On a stream, keys of earlier micro-batches count as well.
    """
    rows = bronze_columns(changes, F.lit(None).cast("string"), F.lit(None).cast("timestamp"))
    valid = require_fields(rows).where(F.col("op") == INSERT).withColumn("event_timestamp", parse_utc_time("timestamp"))
    timed = valid.where(F.col("event_timestamp").isNotNull())
    return timed.select("pk", "user_id", "event_type", "event_timestamp").dropDuplicates(["pk"])


def _run(rows: DataFrame, results: PartialResults, paths: StreamPaths, name: str, summarise: Callable, mode: str = "append") -> None:
    """Add ``summarise`` (rows of a micro-batch, its number) of all micro-batches that can be had."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # read again, it would go through the state store once more
        # The state needs a fixed number of partitions, so Spark plans its queries without adapting them.
        # What follows needs only as many as a micro-batch has rows for.
        conf = batch.sparkSession.conf
        planned = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            results.add(summarise(batch, epoch_id), epoch_id)
        finally:
            conf.set(ADAPTIVE, planned)
            batch.unpersist()

    query = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(apply)
        .option("checkpointLocation", paths.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def _sum_hours(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "event_type", "user_id").agg(F.sum("records").alias("records"))


def event_counts_available(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int = 1) -> DataFrame:
    """Hourly counts of newly inserted events per type, updated as late records land."""
    results = PartialResults(spark, paths.output("hourly_counts"), HOURLY, _sum_hours)
    m = F.unix_micros("event_timestamp")
    hour = F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR))).alias("window_start")

    def summarise(new: DataFrame, epoch_id: int) -> DataFrame:
        return new.groupBy(hour, "event_type", "user_id").agg(F.count("*").alias("records"))

    _run(counted_inserts(change_file_stream(spark, landing, max_files)), results, paths, "hourly_counts", summarise)
    return results.read().groupBy("window_start", "event_type").agg(F.sum("records").alias("records"), F.count("*").alias("users"))


def join_sessions(parts: DataFrame, gap_seconds: int = sessions.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions of all events from the sessions of some of them each.

    Two sessions of a user are one if they overlap or the time between them is at most the gap.  A
    user has few in any one part, as they lie apart by more than the gap, so a window takes them all.
    """
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(latest_end) > gap_seconds * MICROS_PER_SECOND
    first = F.when(latest_end.isNull() | apart, F.col("session_start"))
    began = F.last("first", ignorenulls=True).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    labelled = parts.withColumn("first", first).withColumn("began", began)
    return labelled.groupBy("user_id", F.col("began").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )


def sessions_available(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int = 1) -> DataFrame:
    """Sessions of inserted events per user, merged or extended as late records land."""
    results = PartialResults(spark, paths.output("sessions"), SESSIONS, join_sessions)
    # Without the key, by which the state is dealt: sessions use a micro-batch twice, and Spark doesn't find
    # the second use in its cache if the rows' partitioning is known.  It would go through the state again.
    new = counted_inserts(change_file_stream(spark, landing, max_files)).select("user_id", "event_timestamp")
    _run(new, results, paths, "sessions", lambda batch, epoch_id: sessions.user_sessions(batch))
    return results.read()


def file_figures_available(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int = 1) -> DataFrame:
    """Per landed file, its ingest figures, added once when the file is processed."""
    schema = monitoring.file_ingest_stats(empty_frame(spark, schemas.CHANGE_FEED)).schema
    results = PartialResults(spark, paths.output("file_figures"), schema, lambda parts: parts)
    changes = change_file_stream(spark, landing, max_files)
    _run(changes, results, paths, "file_figures", lambda batch, epoch_id: monitoring.file_ingest_stats(batch))
    return results.read()


def _latest_counts(parts: DataFrame) -> DataFrame:
    """The counts of each user's last change; they include all before it."""
    return parts.groupBy("user_id").agg(F.max_by(F.struct(*parts.columns[1:]), "epoch").alias("last")).select("user_id", "last.*")


def user_change_counts_available(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int = 1) -> DataFrame:
    """Running per-user counts of change kinds and latest change time."""
    results = PartialResults(spark, paths.output("user_change_counts"), CHANGE_COUNTS, _latest_counts)
    rows = require_fields(
        bronze_columns(change_file_stream(spark, landing, max_files), F.lit(None).cast("string"), F.lit(None).cast("timestamp"))
    )
    op = F.col("op")
    running = rows.groupBy("user_id").agg(
        F.count_if(op == "I").alias("inserts"),
        F.count_if(op == "U").alias("updates"),
        F.count_if(op == "D").alias("deletes"),
        F.count_if(~op.isin("I", "U", "D")).alias("other_ops"),
        F.max("updated_at").alias("last_change_at"),
    )
    stamp = lambda changed, epoch_id: changed.withColumn("epoch", F.lit(epoch_id))
    _run(running, results, paths, "user_change_counts", stamp, "update")
    return results.read().drop("epoch")
