"""The step-by-step operators agree with the fused jobs built from them."""

import datetime as dt

from pyspark.sql import functions as F
from strata.context import RunContext
from strata.operators import cdc, ingest
from tests.helpers import change, feed

RUN = RunContext.at("r", "2024-06-30T00:00:00Z")
AS_OF = dt.date(2024, 3, 10)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def sample(spark):
    return feed(spark, [
        change(user="a"), change(user="a", op="U", updated_at="2024-03-01T10:05:00Z", page="/b"),
        change(user="a", timestamp="2024-03-02T09:00:00Z", event_type="purchase", amount=3.5),
        change(user="b", event_type="view"), change(user="b", event_type="view"),
        change(user="c", op="D", updated_at="2024-03-03T00:00:00Z"), change(user="c"),
        change(user=None), change(user="d", timestamp="garbage", updated_at="2024-03-01T00:00:00Z"),
    ])


def test_latest_per_key_equals_resolve_latest(spark):
    valid = cdc.require_fields(ingest.to_bronze(sample(spark), RUN))
    cols = ["pk", "op", "updated_at", "feature_hash"]
    assert rows(cdc.latest_per_key(valid), cols) == rows(cdc.resolve_latest(valid), cols)


def test_marks_and_hash_options(spark):
    bronze = ingest.to_bronze(sample(spark), RUN)
    mark = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    assert ingest.newer_by_updated_at(bronze, mark).count() == 3
    assert ingest.newer_by_event_time(bronze, mark).count() == 1
    assert ingest.newer_by_updated_at(bronze, None).count() == bronze.count()
    skipped = ingest.add_feature_hash(bronze, ["user_id", "page", "amount"], null_token=None, name="h")
    assert skipped.where(F.col("user_id").isNull()).select("h").first()[0] is not None
