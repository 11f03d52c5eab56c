"""Bronze and Silver for event sources with a key and columns of their own."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from strata.context import RunContext
from strata.functions.changes import INSERT
from strata.functions.times import utc_date
from strata.operators.cdc import require_fields
from strata.plans.merge import CurrentState
from strata.sources.tables import table_path
from strata.sources.versions import VersionedLayer
from strata.sources.workspace import new_workspace

CHANGE_COLUMNS = StructType(
    [StructField("pk", StringType()), StructField("op", StringType()), StructField("updated_at", TimestampType()), StructField("run_id", StringType())]
)
EVENTS_RUN = RunContext.at("events-1", "2024-06-30T00:00:00Z")


@dataclass(frozen=True)
class EventSource:
    """A source's records: their columns, which of them is the event's key, and which its time.

    ``user_id`` and ``event_type`` are needed; all other columns are kept as they are.
    """

    schema: StructType
    key: str
    time: str

    def __post_init__(self) -> None:
        clashing = set(self.schema.names) & {*CHANGE_COLUMNS.names, "event_timestamp", "event_date"}
        missing = {self.key, self.time, "user_id", "event_type"} - set(self.schema.names)
        if clashing or missing:
            raise ValueError(f"the source has columns {sorted(clashing)} that layers add, or lacks {sorted(missing)}")

    @property
    def payload(self) -> list[str]:
        return [n for n in self.schema.names if n not in (self.key, self.time, "user_id", "event_type")]

    @property
    def silver_schema(self) -> StructType:
        first = [CHANGE_COLUMNS["pk"], *(self.schema[n] for n in (self.key, "user_id", "event_type"))]
        times = [StructField("event_timestamp", TimestampType()), StructField("event_date", DateType())]
        return StructType([*first, *times, *(self.schema[n] for n in self.payload), *(CHANGE_COLUMNS[n] for n in ("updated_at", "op", "run_id"))])


def _as_utc(column: str, kind: str) -> Column:
    """A time as an instant; one without a zone is read as UTC, whatever the session's zone."""
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp") if kind == "timestamp_ntz" else F.col(column).cast("timestamp")


class SourceLayers:
    """Bronze with every record of a source, and Silver with the newest version of every event."""

    def __init__(self, spark: SparkSession, root: str, source: EventSource):
        self.source = source
        self.bronze = VersionedLayer(spark, f"{root}/bronze/events", StructType([*source.schema.fields, *CHANGE_COLUMNS.fields]))
        self.state = CurrentState(spark, f"{root}/silver/events", source.silver_schema, self._order)

    def _order(self, incoming: Column) -> Column:
        """Newest first by change time; at equal times a change beats what Silver holds, then the columns decide."""
        return F.struct("updated_at", incoming.alias("incoming"), "user_id", "event_type", *self.source.payload)

    def ingest(self, records: DataFrame, run: RunContext) -> None:
        """Append records to Bronze and merge them into Silver; a run that is repeated changes nothing."""
        time = _as_utc(self.source.time, dict(records.dtypes)[self.source.time])
        changes = {"pk": F.sha2(F.col(self.source.key).cast("string"), 256), "op": F.lit(INSERT), "updated_at": time, "run_id": F.lit(run.run_id)}
        self.bronze.append(records.withColumns(changes), run.run_id)
        rows = require_fields(self.bronze.read_commit(run.run_id))
        versions = rows.withColumn("event_timestamp", F.col("updated_at")).withColumn("event_date", utc_date("updated_at"))
        self.state.merge(versions, run.run_id)

    def correct(self, corrections: DataFrame, label: str) -> None:
        """Merge corrected Silver rows.  They may change an event's type or time, never its key."""
        self.state.merge(corrections.withColumn("event_date", utc_date("event_timestamp")), label, keys_move=True)

    def silver(self) -> DataFrame:
        return self.state.rows()


def onboarded_events(spark: SparkSession, data_dir: str) -> SourceLayers:
    """The layers of the events table, whose events have an id of their own."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    layers = SourceLayers(spark, new_workspace(spark, "event_source"), EventSource(events.schema, "event_id", "ts"))
    layers.ingest(events, EVENTS_RUN)
    return layers


def event_source_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of a further event source, under its own event id and with its extra columns."""
    return onboarded_events(spark, data_dir).silver()
