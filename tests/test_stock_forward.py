"""Stock rolled forward, against reference SQL and a plain loop over made-up movements."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from proofbox.operators import stock_forward as sf
from proofbox.oracle import reference_sql
from proofbox.plans import inventory as plans
from tests.builders import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["roll_forward_stock", "post_purchases"])
def test_matches_reference_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert assert_same(getattr(plans, name)(spark, data), duck(data), reference_sql(name)) > 0


def test_equals_a_plain_loop_with_ties(spark):
    rnd = random.Random(3)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    moves = []
    for event in range(400):  # few moments, so that many movements share one
        kind, at = rnd.choice(sf.KINDS), rnd.choice([None, *(start + dt.timedelta(hours=9 * h) for h in range(12))])
        for _ in range(rnd.randint(1, 3) if kind == sf.USAGE else 1):
            amount = Decimal(rnd.randint(1, 60)) if kind == sf.PURCHASE else Decimal(rnd.randint(-50, 20 if kind == sf.ADJUST else -1))
            moves.append((rnd.randint(1, 4), kind, event % 200, amount, at))
    opening = {1: Decimal(10), 2: Decimal(-5), 3: None, 4: Decimal(0), 5: Decimal(7)}
    expected = {i: q or Decimal(0) for i, q in opening.items()}
    together = defaultdict(Decimal)
    for ingredient, kind, event, amount, at in moves:
        together[at or dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), sf.KINDS.index(kind), event, ingredient] += amount
    for (_, place, _, ingredient), amount in sorted(together.items()):
        expected[ingredient] += amount
        if place:
            expected[ingredient] = max(Decimal(0), expected[ingredient])
    t = tables(spark, ingredients=[{"id": i, "name": "x", "quantity": q} for i, q in opening.items()])
    raw = [(n, 1, "received", "", at, event, str(i), f" +{amount} ", "2.5") for n, (i, kind, event, amount, at) in enumerate(moves)
           if kind == sf.PURCHASE]
    lines = spark.createDataFrame(raw, "po_ref long, supplier_id long, status string, notes string, ordered_date timestamp, "
                                  "line_no long, ingredient_id string, qty string, unit_cost string")
    frame = spark.createDataFrame(moves, sf.MOVEMENT_SCHEMA)
    rolled = sf.roll_forward_stock(t, lines, frame.filter("kind = 'adjust'"), frame.filter("kind = 'usage'")).collect()
    assert {r.ingredient_id: r.closing_stock for r in rolled} == expected
