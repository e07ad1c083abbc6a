"""Cart pricing on made-up carts."""

from decimal import Decimal

from proofbox.operators import carts
from proofbox.plans import orders as plans


def test_price_carts(spark):
    # Made-up carts and a saved add-on list for the test.
    rows = [
        (1, '8" Round (serves 12-16)', "Red Velvet", "Birthday", ["Fresh Flowers", "Fresh Flowers", "Mystery"],
         "Happy 30th", "", [("Water", 2), ("Nope", 3)], [("Snickerdoodle", None), ("Lemon Crinkle", 0)]),
        (2, None, None, None, [], None, None, [], []),
    ]
    cart_df = spark.createDataFrame(rows, carts.CART_SCHEMA)
    listed = spark.createDataFrame([  # a made-up price list
        ("size", '8" Round (serves 12-16)', Decimal("52"), 0), ("addon", "Fresh Flowers", Decimal("15"), 1),
        ("drink", "Water", Decimal("1.50"), 2), ("treat", "Snickerdoodle", Decimal("2.75"), 3),
        ("treat", "Lemon Crinkle", Decimal("3"), 4)], carts.CATALOG_SCHEMA)
    saved = spark.createDataFrame([("addon", "Fresh Flowers", Decimal("16"), 0)], carts.CATALOG_SCHEMA)
    out = {(r.cart_id, r.line_no): r for r in carts.price_carts(cart_df, listed, saved).collect()}
    cake = out[(1, 1)]
    assert cake.name == "Red Velvet cake to order"
    assert cake.unit_price == Decimal("84.00") and cake.quantity == 1
    assert cake.description == ('flavour Red Velvet; size 8" Round (serves 12-16); for Birthday; icing text Happy 30th; '
                                'with Fresh Flowers and Fresh Flowers and Mystery')
    assert (out[(1, 2)].name, out[(1, 2)].total) == ("Water", Decimal("3.00"))
    assert (out[(1, 4)].name, out[(1, 4)].quantity, out[(1, 4)].total) == ("Snickerdoodle", 1, Decimal("2.75"))
    assert set(out) == {(1, 1), (1, 2), (1, 4), (2, 1)}
    assert (out[(2, 1)].name, out[(2, 1)].total, out[(2, 1)].description) == ("cake to order", Decimal("0.00"), "")


def test_every_waiting_cart_has_one_cake_line(spark, sf001):
    lines = plans.price_carts(spark, sf001)
    waiting = spark.read.parquet(f"{sf001}/inbox.parquet").filter("record = 'carts'").count()
    assert lines.filter("kind = 'cake'").count() == waiting > 0
    assert lines.filter("kind <> 'cake' and total <= 0").count() == 0
    assert lines.select("cart_id", "line_no").distinct().count() == lines.count()


def test_treats_cost_what_the_price_list_says(spark, sf001):
    prices, saved = {}, {}
    for r in sorted(spark.read.parquet(f"{sf001}/shop_lists.parquet").filter("kind = 'treat'").collect(), key=lambda r: r.id):
        (saved if r.saved else prices)[r.name] = r.price
    prices = saved or prices
    expected = sum(prices.get(x.name, 0) * (1 if x.quantity is None else x.quantity)
                   for r in spark.read.parquet(f"{sf001}/inbox.parquet").filter("record = 'carts'").collect()
                   for x in r.treats or ())
    assert plans.price_carts(spark, sf001).filter("kind = 'treat'").groupBy().sum("total").first()[0] == expected > 0
