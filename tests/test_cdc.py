"""Change resolution on hand-made histories."""

import datetime as dt


from strata.context import RunContext
from strata.operators.cdc import change_history, current_state, deleted_keys, require_fields, state_as_of, state_changes
from strata.operators.ingest import to_bronze
from tests.helpers import change, feed, ts

RUN = RunContext.at("r1", "2024-06-30T00:00:00Z")


def silver_of(spark, rows):
    return current_state(to_bronze(feed(spark, rows), RUN))


def test_insert_then_update_keeps_update(spark):
    rows = [change(page="/a"), change(op="U", updated_at="2024-03-01T10:01:30Z", page="/b")]
    out = silver_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["op"] == "U"


def test_update_without_insert_is_live_and_delete_without_insert_is_not(spark):
    rows = [change(user="u1", op="U"), change(user="u2", op="D")]
    assert [r["user_id"] for r in silver_of(spark, rows).collect()] == ["u1"]


def test_delete_tied_with_update_wins(spark):
    rows = [change(op="I"), change(op="U", updated_at="2024-03-01T11:00:00Z", page="/x"),
            change(op="D", updated_at="2024-03-01T11:00:00Z")]
    assert silver_of(spark, rows).count() == 0


def test_older_update_after_delete_stays_deleted(spark):
    rows = [change(op="I"), change(op="D", updated_at="2024-03-02T00:00:00Z"),
            change(op="U", updated_at="2024-03-01T12:00:00Z", page="/late", batch_file="raw/f9.json")]
    assert silver_of(spark, rows).count() == 0


def test_reinsert_after_delete_is_live(spark):
    rows = [change(op="I"), change(op="D", updated_at="2024-03-02T00:00:00Z"),
            change(op="I", updated_at="2024-03-02T02:00:00Z")]
    assert silver_of(spark, rows).count() == 1


def test_unknown_codes_stay_live_and_plain_events_are_inserts(spark):
    rows = [change(user="u1", op="d"), change(user="u2", op="X"), change(user="u3", op=None, updated_at=None)]
    rows[2]["updated_at"] = None
    out = {r["user_id"]: r["op"] for r in silver_of(spark, rows).collect()}
    assert out == {"u1": "d", "u2": "X", "u3": "I"}


def test_null_change_time_ranks_last(spark):
    rows = [change(op="U", updated_at="not-a-time", timestamp="bad", page="/null-time"),
            change(op="I", updated_at="2024-03-01T10:00:00Z", timestamp="bad", page="/timed")]
    out = silver_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["updated_at"] is not None


def test_offsets_order_by_instant(spark):
    # 12:00+02:00 is 10:00Z, earlier than 10:30Z despite sorting later as text
    rows = [change(op="U", updated_at="2024-03-01T12:00:00+02:00", page="/early"),
            change(op="D", updated_at="2024-03-01T10:30:00Z")]
    assert silver_of(spark, rows).count() == 0


def test_missing_user_or_type_dropped_empty_text_kept(spark):
    rows = [change(user=None), change(event_type=None), change(user="")]
    out = silver_of(spark, rows).collect()
    assert [r["user_id"] for r in out] == [""]


def test_event_time_and_date_in_utc(spark):
    out = silver_of(spark, [change(timestamp="2024-03-01T23:30:00-02:00")]).first()
    assert out["event_date"] == dt.date(2024, 3, 2)


def test_history_numbers_versions_and_marks_winner(spark):
    rows = [change(op="I"), change(op="I"), change(op="U", updated_at="2024-03-01T11:00:00Z", page="/b"),
            change(op="D", updated_at="2024-03-01T11:00:00Z")]
    valid = require_fields(to_bronze(feed(spark, rows), RUN))
    hist = change_history(valid).orderBy("version_no").collect()
    assert [h["op"] for h in hist] == ["I", "U", "D"]
    assert [h["copies"] for h in hist] == [2, 1, 1]
    assert [h["is_latest"] for h in hist] == [False, False, True]
    assert not any(h["live"] for h in hist)
    dk = deleted_keys(valid).first()
    assert dk["versions"] == 4 and dk["deleted_at"] is not None


def test_state_as_of_and_changes(spark):
    rows = [change(user="a", op="I", updated_at="2024-03-01T00:00:00Z"),
            change(user="a", op="D", updated_at="2024-03-05T00:00:00Z"),
            change(user="b", op="I", updated_at="2024-03-04T00:00:00Z"),
            change(user="c", op="I", updated_at="2024-03-01T00:00:00Z"),
            change(user="c", op="U", updated_at="2024-03-04T00:00:00Z", page="/new"),
            change(user="d", op="I", updated_at="2024-03-01T00:00:00Z")]
    bronze = to_bronze(feed(spark, rows), RUN)
    t1, t2 = ts("2024-03-02T00:00:00Z"), ts("2024-03-06T00:00:00Z")
    assert {r["user_id"] for r in state_as_of(bronze, t1).collect()} == {"a", "c", "d"}
    counts = state_changes(require_fields(bronze), t1, t2).first().asDict()
    assert counts == {"event_type": "click", "inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
