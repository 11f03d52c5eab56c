"""Jobs that keep layers current equal full rebuilds; erased users are gone from every file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.context import RunContext
from strata.operators.ingest import to_bronze
from strata.plans.event_sources import EventSource, SourceLayers
from strata.plans.layers import read_audit
from strata.sources.workspace import new_workspace
from tests.helpers import change
from tests.test_incremental import RUN

DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18)]


def midnight(day):
    return RunContext(f"gold-{day}", dt.datetime(day.year, day.month, day.day), day)


def test_event_source_with_its_own_key(spark):
    kind = "id long, at timestamp_ntz, user_id long, event_type string, note string"
    time = dt.datetime(2024, 1, 1, 23, 30)
    rows = [
        (1, time, 7, "view", "a"), (2, time, 7, "view", "a"),  # equal in all but the key
        (3, None, 1, "", None), (3, time, 1, "", "x"), (3, time, 1, "", "y"), (3, time, 1, "", None),
        (4, time, None, "view", "no user"), (5, time, 2, None, "no type"),
    ]
    events = spark.createDataFrame(rows, kind)
    layers = SourceLayers(spark, new_workspace(spark, "source"), EventSource(events.schema, "id", "at"))
    for _ in range(2):
        layers.ingest(events, RUN)
    assert layers.bronze.read().count() == 8 and set(events.columns) < set(layers.bronze.schema.names)
    silver = {r.id: r for r in layers.silver().collect()}
    assert set(silver) == {1, 2, 3} and silver[3].note == "y" and silver[3].event_type == "" and silver[1].event_date == dt.date(2024, 1, 1)

    def corrected(key, at, **columns):
        changes = {"op": F.lit("U"), "updated_at": F.lit(at).cast("timestamp"), **columns}
        return layers.silver().where(F.col("id") == key).withColumns(changes)

    late = F.col("event_timestamp") + F.expr("INTERVAL 1 HOUR")
    batch = corrected(1, "2024-02-01T00:00:00Z", event_timestamp=late, event_type=F.lit("click"))
    batch = batch.union(corrected(2, "2024-02-01T00:00:00Z", op=F.lit("D"))).union(corrected(3, "2023-01-01T00:00:00Z", note=F.lit("too late")))
    layers.correct(batch, "corrections")
    layers.correct(batch, "corrections again")
    silver = {r.id: r for r in layers.silver().collect()}
    assert set(silver) == {1, 3} and silver[3].note == "y"
    assert (silver[1].event_type, silver[1].event_date) == ("click", dt.date(2024, 1, 2))
    with pytest.raises(ValueError):
        EventSource(layers.state.schema, "id", "event_timestamp")
