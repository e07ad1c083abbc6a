import os
import time

import pyarrow.parquet as pq
import pytest

from proofbox.operators import lifecycle
from proofbox.oracle import reference_sql
from proofbox.plans import lifecycle as plans
from tests.builders import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_receipt_outbox_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    n = assert_same(plans.receipt_outbox(spark, data), duck(data), reference_sql("receipt_outbox"))
    assert n > 0


def test_status_transitions_example(spark):
    # Made-up status events for the test.
    ev = spark.createDataFrame([
        (1, 7, "pending", "2025-01-01 10:00:00"), (2, 7, "in_production", "2025-01-01 11:00:00"),
        (3, 7, "bogus", "2025-01-01 11:30:00"), (4, 7, "ready", "2025-01-01 12:00:00"),
        (5, 7, "in_production", "2025-01-01 13:00:00"), (6, 7, "in_production", "2025-01-01 14:00:00"),
        (7, 8, "confirmed", "2025-01-01 10:00:00")],
        "event_id long, order_id long, status string, ts string").selectExpr(
        "event_id", "order_id", "status", "cast(ts as timestamp) as ts")
    init = spark.createDataFrame([(8, "in_production")], "order_id long, status string")
    rows = {r.event_id: r for r in lifecycle.status_transitions(ev, init).collect()}
    assert 3 not in rows
    assert [rows[i].entered_production for i in (1, 2, 4, 5, 6, 7)] == [False, True, False, True, False, False]
    assert rows[7].old_status == "in_production" and rows[6].is_current and not rows[5].is_current


def test_production_usage_counts_each_entry(spark):
    # Made-up order, lines and recipe for the test.
    t = tables(spark,
               order_items=[{"id": 1, "order_id": 7, "recipe_id": 3, "name": "Cake", "quantity": 0, "unit_price": 1},
                            {"id": 2, "order_id": 7, "recipe_id": 3, "name": "Cake", "quantity": 2, "unit_price": 1},
                            {"id": 3, "order_id": 7, "recipe_id": None, "name": "Fee", "quantity": 1, "unit_price": 1}],
               recipe_ingredients=[{"id": 1, "recipe_id": 3, "ingredient_id": 9, "quantity": "0.5"}])
    ev = spark.createDataFrame([(1, 7, "in_production"), (2, 7, "ready"), (3, 7, "in_production")],
                               "event_id long, order_id long, status string").selectExpr(
        "*", "timestamp'2025-01-01 10:00:00' + make_interval(0,0,0,0,event_id) as ts")
    usage = lifecycle.production_usage(t, lifecycle.status_transitions(ev)).collect()
    assert sorted((r.event_id, r.order_item_id, float(r.delta)) for r in usage) == [
        (1, 1, -0.5), (1, 2, -1.0), (3, 1, -0.5), (3, 2, -1.0)]


@pytest.mark.parametrize("name", ["status_transitions", "production_usage", "status_outbox", "request_alerts"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_over_stored_logs_match_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(getattr(plans, name)(spark, data), duck(data), reference_sql(name)) > 0
