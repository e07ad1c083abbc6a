"""Reserved stock, demand forecast, merged customer records and retention."""

import datetime as dt
from decimal import Decimal

import pytest

from proofbox.operators import customer_records, forecast, reservations
from proofbox.plans import production
from tests.builders import tables


def test_stock_goes_to_the_earliest_pickups(spark):
    # Made-up orders needing 3, 4 and 1 of a stock of 5, and one that is in production already.
    order = lambda i, day, status="pending": {"id": i, "status": status, "pickup_date": f"2025-07-0{day}"}
    t = tables(spark, bake_orders=[order(3, 1), order(1, 2), order(2, 2, "confirmed"), order(4, 1, "in_production")],
               order_items=[{"id": i, "order_id": i, "recipe_id": 1, "quantity": q} for i, q in ((3, 3), (1, 4), (2, None), (4, 9))],
               recipe_ingredients=[{"id": 1, "recipe_id": 1, "ingredient_id": 7, "quantity": 1}],
               ingredients=[{"id": 7, "name": "Flour", "quantity": 5}])
    got = {r.order_id: (r.reserved, r.missing, r.can_make) for r in reservations.reserve_stock(t, "2025-06-30 18:00:00").collect()}
    assert got == {3: (Decimal(3), Decimal(0), True), 1: (Decimal(2), Decimal(2), False), 2: (Decimal(0), Decimal(1), False)}


def test_merging_twice_changes_nothing(spark):
    # Made-up customers: 2, 5 and 9 share an email.
    t = tables(spark, customers=[{"id": 5, "name": "Ann", "email": " Ann@example.com", "phone": "555-0101"},
                                 {"id": 2, "name": "A.", "email": "ann@example.com ", "phone": " "},
                                 {"id": 9, "name": "Ann", "email": "ann@example.com", "phone": "555-0109", "birthday": "1990-01-02"},
                                 {"id": 3, "name": "Bo", "email": " "}, {"id": 4, "name": "Cy", "email": None}],
               bake_orders=[{"id": 1, "customer_id": 9}, {"id": 2, "customer_id": None}, {"id": 3, "customer_id": 77}, {"id": 4, "customer_id": 2}],
               loyalty_members=[{"id": 8, "customer_id": 5, "points": 3}, {"id": 7, "customer_id": 9, "points": 4}])
    once = customer_records.merge_customers(t)
    assert {tuple(r) for r in once["summary"].collect()} == {
        (2, 3, "555-0101", dt.date(1990, 1, 2), 2, 7), (3, 1, None, None, 0, None), (4, 1, None, None, 0, None)}
    assert {(r.id, r.customer_id) for r in once["bake_orders"].collect()} == {(1, 2), (2, None), (3, 77), (4, 2)}
    assert [(r.id, r.customer_id, r.points) for r in once["loyalty_members"].collect()] == [(7, 2, 7)]
    names = ("customers", "bake_orders", "loyalty_members")
    twice = customer_records.merge_customers(t.replace(**{n: once[n] for n in names}))
    for name in names:
        assert sorted(map(str, twice[name].collect())) == sorted(map(str, once[name].collect()))


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    rows = production.forecast_demand(spark, sf001).collect()
    last = {r.recipe_id: r.units_sold for r in production.forecast_demand(spark, sf001, "2025-05-26").collect()
            if r.week_start == dt.date(2025, 5, 26)}
    error = sum(abs(r.forecast - r.units_sold) for r in rows)
    assert 0 < error < 0.9 * sum(abs(last.get(r.recipe_id, 0) - r.units_sold) for r in rows)


def test_later_orders_do_not_change_a_forecast(spark):
    # Made-up sales of one recipe: 6 units in the two weeks before, some in the first week forecast.
    order = lambda i, created, **more: {"id": i, "status": "ready", "created": created, **more}
    t = tables(spark, bake_orders=[order(1, "2025-05-19 00:00:00"), order(2, "2025-06-01 23:59:59"), order(3, "2025-06-02 00:00:00"),
                                   order(4, "2025-05-30 00:00:00", status="cancelled"), order(5, None), order(6, "2025-05-18 23:00:00")],
               order_items=[{"id": i, "order_id": i, "recipe_id": 1, "quantity": q} for i, q in enumerate([5, 0, 7, 9, 9, 9], start=1)])
    rows = forecast.forecast_demand(t, "2025-06-02", weeks=2, history=2).orderBy("week_start").collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2025, 6, 2), 7, 3.0), (1, dt.date(2025, 6, 9), 0, 3.0)]
