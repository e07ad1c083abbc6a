"""Hand-computed cases for the planning and recipe jobs."""

from decimal import Decimal

from proofbox.operators import production as op
from tests.builders import tables

AS_OF = "2025-06-30 18:00:00"


def test_shopping_list_example(spark):
    # Recipe uses 3 units; stock 5 at 2.40; lines due today (2), in 6 days (0 -> 1), in 7 days (9).
    t = tables(
        spark,
        ingredients=[{"id": 1, "name": "Flour", "unit": "lbs", "quantity": 5, "cost_per_unit": 2.40}],
        recipe_ingredients=[{"id": 1, "recipe_id": 10, "ingredient_id": 1, "quantity": 3}],
        bake_orders=[
            {"id": 1, "order_number": "A", "customer_name": "x", "status": "pending", "pickup_date": "2025-06-30"},
            {"id": 2, "order_number": "B", "customer_name": "y", "status": "ready", "pickup_date": "2025-07-06"},
            {"id": 3, "order_number": "C", "customer_name": "z", "status": "pending", "pickup_date": "2025-07-07"},
            {"id": 4, "order_number": "D", "customer_name": "w", "status": "delivered", "pickup_date": "2025-06-30"},
        ],
        order_items=[
            {"id": 1, "order_id": 1, "recipe_id": 10, "name": "Cake", "quantity": 2, "unit_price": 1},
            {"id": 2, "order_id": 2, "recipe_id": 10, "name": "Cake", "quantity": 0, "unit_price": 1},
            {"id": 3, "order_id": 3, "recipe_id": 10, "name": "Cake", "quantity": 9, "unit_price": 1},
            {"id": 4, "order_id": 4, "recipe_id": 10, "name": "Cake", "quantity": 5, "unit_price": 1},
        ],
    )
    rows = op.shopping_list(t, AS_OF, 7).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.needed == Decimal("9.000")
    assert r.buy_qty == Decimal("4.0000")
    assert r.est_cost == Decimal("9.60")
    assert r.needed_cost == Decimal("21.60")
    assert r.to_buy is True
    assert r.supplier_name is None


def _recipe_tables(spark):
    return tables(
        spark,
        ingredients=[
            {"id": 1, "name": "Flour", "unit": "lbs", "cost_per_unit": 0.70},
            {"id": 2, "name": "Sugar", "unit": "lbs", "cost_per_unit": 0.55},
            {"id": 3, "name": "Butter", "unit": " LBS", "cost_per_unit": 3.20},
        ],
        recipes=[{"id": 7, "name": "Sponge", "servings": 12, "base_price": 65, "active": True,
                  "prep_mins": 30, "bake_mins": None},
                 {"id": 8, "name": "Empty", "servings": 0, "base_price": 10, "active": True}],
        recipe_ingredients=[
            {"id": 1, "recipe_id": 7, "ingredient_id": 1, "quantity": 2, "unit": "lbs"},
            {"id": 2, "recipe_id": 7, "ingredient_id": 2, "quantity": 3, "unit": "lbs"},
            {"id": 3, "recipe_id": 7, "ingredient_id": 3, "quantity": 1, "unit": "lbs"},
            {"id": 4, "recipe_id": 7, "ingredient_id": 99, "quantity": 5, "unit": "cup"},
        ],
    )


def test_recipe_costs_and_margins_example(spark):
    t = _recipe_tables(spark)
    costs = {r.recipe_id: r for r in op.recipe_costs(t).collect()}
    assert costs[7].cost == Decimal("6.25")
    assert costs[7].cost_per_serving == Decimal("0.52")
    assert costs[7].line_count == 3          # the line of an unknown ingredient is not counted
    assert costs[7].total_mins == 30
    assert costs[7].unit_mismatch is False   # ' LBS' equals 'lbs' after trimming and lower-casing
    assert costs[8].cost == Decimal("0.00") and costs[8].cost_per_serving == Decimal("0.00")
    margins = {r.recipe_id: r for r in op.recipe_margins(t).collect()}
    m = margins[7]
    assert (m.profit, m.margin_pct, m.band) == (Decimal("58.75"), Decimal("90.38"), "high")
    assert (m.price_at_30, m.price_at_50, m.price_at_65) == (Decimal("8.93"), Decimal("12.50"), Decimal("17.86"))
    assert margins[8].profit is None and margins[8].price_at_30 is None


def test_kitchen_queue_line_without_recipe_keeps_one_row(spark):
    t = tables(
        spark,
        ingredients=[{"id": 1, "name": "Flour", "quantity": 1}],
        recipes=[{"id": 7, "name": "Sponge", "prep_mins": 10, "bake_mins": 20}],
        recipe_ingredients=[{"id": 1, "recipe_id": 7, "ingredient_id": 1, "quantity": 0.75}],
        bake_orders=[{"id": 1, "order_number": "A", "customer_name": "x", "status": "confirmed",
                      "pickup_date": "2025-07-01"},
                     {"id": 2, "order_number": "B", "customer_name": "y", "status": "pending"}],
        order_items=[{"id": 1, "order_id": 1, "recipe_id": 7, "name": "Cake", "quantity": 2, "unit_price": 1},
                     {"id": 2, "order_id": 1, "recipe_id": None, "name": "Fee", "quantity": 1, "unit_price": 1},
                     {"id": 3, "order_id": 2, "recipe_id": 7, "name": "Cake", "quantity": None, "unit_price": 1}],
    )
    rows = {(r.line_id): r for r in op.kitchen_queue(t).collect()}
    assert rows[1].needed == Decimal("1.50") and rows[1].state == "LOW" and rows[1].rank == 1
    assert rows[2].bom_line_id is None and rows[2].state is None
    assert rows[3].rank == 2 and rows[3].qty1 == 1 and rows[3].state == "OK"
