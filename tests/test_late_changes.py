"""Deletes against older updates that land after them."""

import pytest

from strata.operators.cdc import current_state
from strata.operators.ingest import to_bronze
from strata.operators.late_changes import late_delete_holds
from strata.plans import common
from tests.helpers import change, feed, ts


@pytest.mark.parametrize("restored", [False, True])
def test_late_updates_do_not_undo_a_delete(spark, restored):
    at = lambda day: f"2024-03-{day:02d}T00:00:00Z"
    rows = [
        change(op="I", updated_at=at(1), arrived_at=at(1)),
        change(op="D", updated_at=at(5), arrived_at=at(6)),
        change(op="D", updated_at=at(5), arrived_at=at(8)),  # sent again
        change(op="U", updated_at=at(4), arrived_at=at(7)),
        change(op="U", updated_at=at(4), arrived_at=at(7)),
        change(op="U", updated_at=at(3), arrived_at=at(9)),
        change(op="U", updated_at=at(2), arrived_at=at(6)),  # landed with the delete
        change(op="u", updated_at=at(2), arrived_at=at(9)),
        change(user="on time", op="U", updated_at=at(2), arrived_at=at(2)),
        change(user="on time", op="D", updated_at=at(3), arrived_at=at(3)),
        change(user=None, op="D", updated_at=at(3), arrived_at=at(3)),
        change(user=None, op="U", updated_at=at(2), arrived_at=at(4)),
    ]
    if restored:
        rows.append(change(op="I", updated_at=at(10), arrived_at=at(10)))
    bronze = to_bronze(feed(spark, rows), common.FULL_LOAD, carry=["arrived_at"])
    (row,) = late_delete_holds(bronze, current_state(bronze)).selectExpr("user_id", "event_type", "late_updates", "held", "unix_micros(last_update_landed_at) AS landed").collect()
    assert (row.user_id, row.event_type, row.late_updates, row.held) == ("u1", "click", 3, True)
    assert row.landed == ts(at(9)).timestamp() * 1e6
    revived = bronze.where("op = 'U'").transform(current_state)  # made up: a merge that forgot the delete
    assert [r.held for r in late_delete_holds(bronze, revived).collect()] == [False]
