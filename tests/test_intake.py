"""New orders from requests, with their customers, lines and amounts."""

import datetime as dt
from decimal import Decimal

import pytest

from proofbox.operators import carts, intake, lifecycle
from proofbox.oracle import reference_sql
from proofbox.plans import orders as plans
from tests.builders import tables
from tests.compare import assert_same, duck

REQUEST = ("request_id long, customer_name string, customer_email string, customer_phone string, type string, "
           "pickup_date date, pickup_time string, special_notes string, created timestamp")
NOON = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2025, 6, 5)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_online_orders_match_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(plans.take_online_orders(spark, data), duck(data), reference_sql("take_online_orders")) > 0


def test_made_up_online_orders(spark):
    t = tables(spark, customers=[{"id": 7, "name": "Ann", "email": " A@x ", "phone": "1"}],
               bake_orders=[{"id": 20, "order_number": "CK-250601-4", "customer_name": "Old"}])
    requests = spark.createDataFrame([
        (1, "Ann", "a@X", "2", "online", DAY, "", None, NOON), (2, "New", "n@x", "3", "online", DAY, "", None, NOON),
        (3, "Again", "N@x", None, "online", DAY, "", None, None), (4, "Guest", " ", None, "online", DAY, "", None, NOON),
        (5, " ", "b@x", None, "online", DAY, "", None, NOON), (6, "Late", "b@x", None, "online", None, "", None, NOON),
        (7, "Shop", "s@x", None, "walkin", DAY, "", None, NOON)], REQUEST)
    waiting = spark.createDataFrame([
        (1, "big", "Plum", None, ["nuts", "nuts"], None, None, [("tea", 2)], [], 1), (2, None, None, None, [], None, None, [], [], 1),
        (3, "big", None, None, [], None, None, [], [], 5), (4, "big", None, None, [], None, None, [], [], 99)],
        f"{carts.CART_SCHEMA}, request_id long")
    prices = spark.createDataFrame([("size", "big", Decimal("10"), 0), ("addon", "nuts", Decimal("1.25"), 1),
                                    ("drink", "tea", Decimal("2.05"), 2)], carts.CATALOG_SCHEMA)
    out = intake.take_online_orders(t, requests, waiting, prices, prices.limit(0), "2025-06-02 08:00:00")
    amounts = {r.request_id: tuple(r)[1:] for r in intake.order_amounts(out["orders"], out["lines"]).collect()}
    none = (0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    assert amounts == {1: ("CK-250601-5", 7, 3, Decimal("16.60"), Decimal("1.16"), Decimal("17.76")), 2: ("CK-250601-6", 8, *none),
                       3: ("CK-250602-1", 8, *none), 4: ("CK-250601-7", None, *none)}
    assert {r.request_id: r.reason for r in out["rejects"].collect()} == {5: "no_name", 6: "no_pickup_date"}
    assert {r.id: (r.name, r.phone) for r in out["customers"].collect()} == {7: ("Ann", "2"), 8: ("New", "3")}
    assert {r.order_id for r in out["lines"].collect()} == {21}


def test_requests_of_all_types_become_orders(spark, sf001):
    made = plans.create_orders(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/inbox.parquet").filter("record = 'order_requests'")
    assert made.count() == requests.count() == made.select("order_number").distinct().count()
    with_email = requests.filter("email rlike '[^ ]'").count()
    assert made.filter("customer_id is not null").count() == with_email
    assert made.filter("type is null or trim(type) = ''").count() == 0 and lifecycle.DEFAULT_ORDER_TYPE == "custom"
