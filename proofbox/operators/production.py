"""Recipes, bill-of-materials (BOM) expansion and production planning.

Shopping list, prep sheet, production sheet, kitchen queue, bake summary and daily demand all
expand order lines through the one-level BOM (recipe -> ingredient lines). They differ in which
orders they take, in the key they group by (ingredient id or ingredient name), and in rounding.

Scale notes: order lines are the largest fact table and are skewed (one recipe holds a large
share of lines). Where the rule allows, lines are pre-aggregated to ``(recipe_id, qty1)`` with a
count *before* the BOM join, so the join sees one row per distinct recipe and quantity instead of
one per line, and the partial aggregation runs map-side. The BOM side is a catalogue table; the
join strategy is left to adaptive execution, which broadcasts it only when its measured size is
under the broadcast threshold and otherwise splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.clock import Clock
from proofbox.functions.columns import (
    contains_ci, is_active, is_open, money, norm_unit, qty1, stock_state_strict, zero_if_null,
)
from proofbox.functions.ranking import global_rank, small_rank
from proofbox.sources.tables import Tables


# ---------------------------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------------------------

def bom_lines(t: Tables) -> DataFrame:
    """Recipe ingredient lines whose ingredient exists, with the ingredient's stock fields.

    Repeated (recipe, ingredient) pairs are kept: their quantities add up.
    """
    ing = t.ingredients.select(
        F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"),
        F.col("unit").alias("stock_unit"), F.col("quantity").alias("stock"),
        F.col("cost_per_unit"), F.col("location"), F.col("supplier_id"))
    ri = t.recipe_ingredients.select(
        F.col("id").alias("bom_line_id"), "recipe_id", "ingredient_id",
        F.col("quantity").alias("bom_qty"), F.col("unit").alias("bom_unit"))
    return ri.join(ing, "ingredient_id", "inner")


def due_order_filter(clock: Clock, days: int) -> Column:
    """Open orders with a pickup date in ``[today, today + days)``."""
    end = clock.today + dt.timedelta(days=days)
    return (is_open("status") & (F.col("pickup_date") >= F.lit(clock.today))
            & (F.col("pickup_date") < F.lit(end)))


def order_lines_with_recipe(t: Tables, orders: DataFrame) -> DataFrame:
    """Lines (with a recipe) of the given orders: order_id, line_id, recipe_id, qty1."""
    lines = (t.order_items
             .filter(F.col("recipe_id").isNotNull())
             .select("order_id", F.col("id").alias("line_id"), "recipe_id",
                     qty1("quantity").alias("qty1")))
    return lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")


# ---------------------------------------------------------------------------------------------
# Shopping list and daily demand (keyed by ingredient id, line needs rounded to 3 places)
# ---------------------------------------------------------------------------------------------

def _line_need3(qty_col: Column, qty1_col: Column) -> Column:
    return F.round(qty_col * qty1_col, 3).cast("decimal(18,3)")


def shopping_list(t: Tables, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """What to buy for the open orders due in the next ``days`` days.

    Per ingredient id with any need: needed (sum of per-line needs rounded to 3 places), stock,
    buy quantity, the cost of buying and of the whole need, and the supplier's name.
    """
    clock = Clock.at(as_of)
    orders = t.bake_orders.filter(due_order_filter(clock, days)).select("id")
    lines = order_lines_with_recipe(t, orders)
    # One row per distinct (recipe, qty1): the line need only depends on these two values.
    per_recipe_qty = lines.groupBy("recipe_id", "qty1").agg(F.count(F.lit(1)).alias("n_lines"))
    ri = t.recipe_ingredients.select("recipe_id", "ingredient_id", F.col("quantity").alias("bom_qty"))
    needs = (per_recipe_qty.join(ri, "recipe_id")
             .select("ingredient_id",
                     (_line_need3(F.col("bom_qty"), F.col("qty1")) * F.col("n_lines"))
                     .alias("need")))
    per_ing = needs.groupBy("ingredient_id").agg(F.sum("need").cast("decimal(18,3)").alias("needed"))
    ing = t.ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit",
                               F.col("quantity").alias("qty"), "cost_per_unit", "supplier_id")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    cost = zero_if_null("cost_per_unit", "decimal(12,4)")
    stock = zero_if_null("qty", "decimal(18,4)")
    buy = F.greatest(F.lit(0).cast("decimal(18,4)"),
                     (F.col("needed") - stock)).cast("decimal(18,4)")
    return (per_ing.join(ing, "ingredient_id", "inner")
            .join(sup, "supplier_id", "left")
            .select("ingredient_id", "name", "unit", "supplier_name", "needed",
                    stock.alias("stock"), buy.alias("buy_qty"),
                    money(buy * cost).alias("est_cost"),
                    money(F.col("needed") * cost).alias("needed_cost"),
                    (buy > 0).alias("to_buy")))


def shopping_totals(shopping: DataFrame) -> DataFrame:
    """One row: cost to buy, cost of all needs, and the part already covered by stock."""
    return shopping.agg(
        F.coalesce(F.sum("est_cost"), F.lit(0)).cast("decimal(18,2)").alias("to_buy_cost"),
        F.coalesce(F.sum("needed_cost"), F.lit(0)).cast("decimal(18,2)").alias("needed_cost"),
        F.count_if(F.col("to_buy")).alias("items_to_buy"),
    ).withColumn("covered_cost", (F.col("needed_cost") - F.col("to_buy_cost")).cast("decimal(18,2)"))


def daily_ingredient_demand(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Ingredient need per pickup date for every open order due today or later, with its cost."""
    clock = Clock.at(as_of)
    orders = (t.bake_orders
              .filter(is_open("status") & (F.col("pickup_date") >= F.lit(clock.today)))
              .select(F.col("id").alias("order_id"), "pickup_date"))
    lines = (t.order_items.filter(F.col("recipe_id").isNotNull())
             .select("order_id", "recipe_id", qty1("quantity").alias("qty1")))
    # Pre-aggregate per (order, recipe, qty1) so the BOM join sees each combination once.
    per_order = (lines.join(orders, "order_id")
                 .groupBy("pickup_date", "order_id", "recipe_id", "qty1")
                 .agg(F.count(F.lit(1)).alias("n_lines")))
    ri = (t.recipe_ingredients.select("recipe_id", "ingredient_id", F.col("quantity").alias("bom_qty"))
          .join(t.ingredients.select(F.col("id").alias("ingredient_id")), "ingredient_id", "left_semi"))
    needs = per_order.join(ri, "recipe_id").select(
        "pickup_date", "ingredient_id", "order_id",
        (_line_need3(F.col("bom_qty"), F.col("qty1")) * F.col("n_lines")).alias("need"))
    per_day = needs.groupBy("pickup_date", "ingredient_id").agg(
        F.sum("need").cast("decimal(18,3)").alias("needed"),
        F.count_distinct("order_id").alias("order_count"))
    cost = t.ingredients.select(F.col("id").alias("ingredient_id"),
                                zero_if_null("cost_per_unit", "decimal(12,4)").alias("cpu"))
    return (per_day.join(cost, "ingredient_id")
            .select("pickup_date", "ingredient_id", "needed", "order_count",
                    money(F.col("needed") * F.col("cpu")).alias("needed_cost")))


# ---------------------------------------------------------------------------------------------
# Prep sheet, production sheet, kitchen queue, bake summary (keyed by ingredient name)
# ---------------------------------------------------------------------------------------------

def prep_sheet(t: Tables, as_of: str | dt.datetime, days: int = 3) -> DataFrame:
    """Prep need per ingredient name for the open orders due in the next ``days`` days."""
    clock = Clock.at(as_of)
    orders = t.bake_orders.filter(due_order_filter(clock, days)).select("id")
    lines = order_lines_with_recipe(t, orders)
    per_recipe_qty = lines.groupBy("recipe_id", "qty1").agg(F.count(F.lit(1)).alias("n_lines"))
    bom = bom_lines(t)
    contrib = per_recipe_qty.join(bom, "recipe_id").select(
        "ingredient_name", "bom_line_id", "bom_unit",
        (F.col("bom_qty") * F.col("qty1") * F.col("n_lines")).alias("c"))
    per_name = contrib.groupBy(F.col("ingredient_name")).agg(
        F.sum("c").cast("decimal(18,4)").alias("needed"),
        F.min_by("bom_unit", "bom_line_id").alias("unit"))
    # Stock of the lowest-id ingredient carrying each exact name.
    first_by_name = t.ingredients.groupBy(F.col("name").alias("ingredient_name")).agg(
        F.min_by(F.coalesce(F.col("quantity"), F.lit(0).cast("decimal(18,4)")), "id").alias("stock"))
    stock = F.col("stock")
    return (per_name.join(first_by_name, "ingredient_name", "left")
            .select("ingredient_name", "needed", "unit",
                    stock.cast("decimal(18,4)").alias("stock"),
                    stock_state_strict(stock, F.col("needed")).alias("state"),
                    F.greatest(F.lit(0).cast("decimal(18,4)"), F.col("needed") - stock)
                    .cast("decimal(18,4)").alias("shortfall")))


def production_sheet(t: Tables) -> DataFrame:
    """Per active order and ingredient name: summed need with unit, location, stock and state."""
    orders = t.bake_orders.filter(is_active("status")).select("id")
    lines = order_lines_with_recipe(t, orders)
    bom = bom_lines(t)
    rows = lines.join(bom, "recipe_id").select(
        "order_id", "ingredient_name", "line_id", "bom_line_id", "stock_unit", "location", "stock",
        _line_need3(F.col("bom_qty"), F.col("qty1")).alias("need"))
    first = F.struct("line_id", "bom_line_id")
    per = rows.groupBy("order_id", "ingredient_name").agg(
        F.sum("need").cast("decimal(18,3)").alias("needed"),
        F.min_by(F.struct("stock_unit", "location", "stock"), first).alias("f"))
    return per.select(
        "order_id", "ingredient_name", "needed",
        F.col("f.stock_unit").alias("unit"), F.col("f.location").alias("location"),
        F.col("f.stock").alias("stock"),
        stock_state_strict(F.col("f.stock"), F.col("needed")).alias("state"))


def production_tools(t: Tables, recipe_tools: DataFrame, tools: DataFrame) -> DataFrame:
    """Distinct active tools per active order, by tool name. Of tools that share a name, the one of
    the order's last line is shown, then the one with the greatest category and id."""
    orders = t.bake_orders.filter(is_active("status")).select("id")
    lines = order_lines_with_recipe(t, orders).groupBy("order_id", "recipe_id").agg(F.max("line_id").alias("line_id"))
    links = recipe_tools.select("recipe_id", "tool_id").distinct()
    active = tools.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("tool_id"), F.col("name").alias("tool_name"), "category", "location", "notes")
    rows = lines.join(links.join(active, "tool_id"), "recipe_id")
    return rows.groupBy("order_id", "tool_name").agg(
        F.max(F.struct("line_id", "category", "tool_id", "location", "notes")).alias("t")).select(
        "order_id", "tool_name", "t.tool_id", "t.category", "t.location", "t.notes")


def kitchen_queue(t: Tables) -> DataFrame:
    """Active orders by pickup with every line and its ingredient needs marked OUT, LOW or OK."""
    orders = t.bake_orders.filter(is_active("status")).select(
        F.col("id").alias("order_id"), "pickup_date", "pickup_time")
    ranked = global_rank(orders, [F.col("pickup_date").asc_nulls_last(),
                                  F.col("pickup_time").asc_nulls_last(), F.col("order_id").asc()])
    lines = t.order_items.select(
        "order_id", F.col("id").alias("line_id"), F.col("name").alias("line_name"),
        qty1("quantity").alias("qty1"), "recipe_id")
    rec = t.recipes.select(F.col("id").alias("recipe_id"), "prep_mins", "bake_mins")
    bom = bom_lines(t).select("recipe_id", "bom_line_id", "ingredient_id", "ingredient_name",
                              "bom_qty", "stock")
    needed = F.round(F.col("bom_qty") * F.col("qty1"), 2).cast("decimal(18,2)")
    state = F.when(F.col("bom_line_id").isNull(), F.lit(None).cast("string")).otherwise(
        stock_state_strict(F.col("stock"), needed))
    return (ranked.join(lines, "order_id")
            .join(rec, "recipe_id", "left")
            .join(bom, "recipe_id", "left")
            .select("rank", "order_id", "pickup_date", "pickup_time", "line_id", "line_name",
                    "qty1", "recipe_id", "prep_mins", "bake_mins", "bom_line_id", "ingredient_id",
                    "ingredient_name", needed.alias("needed"), "stock", state.alias("state")))


def bake_summary(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Today's bake: order count, items to make (total and per name) and ingredient need."""
    clock = Clock.at(as_of)
    orders = (t.bake_orders
              .filter(is_open("status") & (F.col("pickup_date") == F.lit(clock.today)))
              .select(F.col("id").alias("order_id")))
    lines = (t.order_items.join(orders, "order_id", "left_semi")
             .select("order_id", "name", "recipe_id", qty1("quantity").alias("qty1")))
    dec = "decimal(18,2)"
    n_orders = orders.agg(F.count(F.lit(1)).cast(dec).alias("value")).select(
        F.lit("orders").alias("kind"), F.lit("").alias("name"), F.lit("").alias("unit"), "value")
    n_items = lines.agg(F.coalesce(F.sum("qty1"), F.lit(0)).cast(dec).alias("value")).select(
        F.lit("items").alias("kind"), F.lit("").alias("name"), F.lit("").alias("unit"), "value")
    per_item = lines.groupBy("name").agg(F.sum("qty1").cast(dec).alias("value")).select(
        F.lit("item").alias("kind"), "name", F.lit("").alias("unit"), "value")
    per_recipe_qty = (lines.filter(F.col("recipe_id").isNotNull())
                      .groupBy("recipe_id", "qty1").agg(F.count(F.lit(1)).alias("n_lines")))
    bom = bom_lines(t)
    per_ing = (per_recipe_qty.join(bom, "recipe_id")
               .groupBy(F.col("ingredient_name").alias("name"),
                        F.coalesce(F.col("bom_unit"), F.lit("")).alias("unit"))
               .agg(money(F.sum(F.col("bom_qty") * F.col("qty1") * F.col("n_lines"))).alias("value"))
               .select(F.lit("ingredient").alias("kind"), "name", "unit", "value"))
    return n_orders.unionByName(n_items).unionByName(per_item).unionByName(per_ing)


# ---------------------------------------------------------------------------------------------
# Recipe costing
# ---------------------------------------------------------------------------------------------

def recipe_costs(t: Tables) -> DataFrame:
    """Ingredient cost per recipe, cost per serving, total minutes and a unit-mismatch flag."""
    bom = bom_lines(t)
    per = bom.groupBy("recipe_id").agg(
        F.sum(F.col("bom_qty") * zero_if_null("cost_per_unit", "decimal(12,4)")).alias("raw"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(norm_unit("bom_unit") != norm_unit("stock_unit")).alias("mismatch"))
    r = t.recipes.select(F.col("id").alias("recipe_id"), "name", "servings", "prep_mins", "bake_mins")
    cost = F.coalesce(money(F.col("raw")), F.lit(0).cast("decimal(18,2)"))
    servings = F.col("servings")
    per_serving = F.when(servings.isNull() | (servings == 0), F.lit(0).cast("decimal(18,2)")) \
        .otherwise(money(cost / servings))
    return (r.join(per, "recipe_id", "left")
            .select("recipe_id", "name",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                    cost.alias("cost"), per_serving.alias("cost_per_serving"),
                    (F.coalesce(F.col("prep_mins"), F.lit(0)) + F.coalesce(F.col("bake_mins"), F.lit(0)))
                    .cast("int").alias("total_mins"),
                    F.coalesce(F.col("mismatch"), F.lit(False)).alias("unit_mismatch")))


# Margin bands and the target margins behind the suggested prices.
HIGH_MARGIN_PCT = 50
MEDIUM_MARGIN_PCT = 25
SUGGESTED_PRICE_DIVISORS = {"price_at_30": "0.70", "price_at_50": "0.50", "price_at_65": "0.35"}


def recipe_margins(t: Tables) -> DataFrame:
    """Profit, margin percent, margin band and suggested prices per recipe."""
    costs = recipe_costs(t).select("recipe_id", "cost")
    r = t.recipes.select(F.col("id").alias("recipe_id"), "base_price")
    price, cost = F.col("base_price"), F.col("cost")
    priced = (price > 0) & (cost > 0)
    profit = (price - cost).cast("decimal(18,2)")
    margin = F.round(profit / price * 100, 2).cast("decimal(9,2)")
    out = r.join(costs, "recipe_id", "left").select(
        "recipe_id", "base_price", F.coalesce(cost, F.lit(0).cast("decimal(18,2)")).alias("cost"))
    out = out.select(
        "recipe_id", "base_price", "cost",
        F.when(priced, profit).alias("profit"),
        F.when(priced, margin).alias("margin_pct"),
        F.when(priced, F.when(margin >= HIGH_MARGIN_PCT, "high")
               .when(margin >= MEDIUM_MARGIN_PCT, "medium").otherwise("low")).alias("band"),
        *[F.when(cost > 0, money(cost / F.lit(d).cast("decimal(3,2)"))).alias(name)
          for name, d in SUGGESTED_PRICE_DIVISORS.items()])
    return out


def recipe_catalog(t: Tables, category: str | None = None, q: str | None = None) -> DataFrame:
    """Active recipes filtered by optional category and name substring, by category and name."""
    r = t.recipes.filter(F.col("active") == F.lit(True))
    if category is not None:
        r = r.filter(F.col("category") == F.lit(category))
    if q is not None:
        r = r.filter(contains_ci("name", q))
    r = r.select("id", "name", "category", "servings", "base_price")
    return small_rank(r, [F.col("category").asc_nulls_last(), F.col("name").asc_nulls_last(),
                          F.col("id").asc()]).select(
        "rank", "id", "name", "category", "servings", "base_price")


def recipe_categories(t: Tables) -> DataFrame:
    """The distinct categories of active recipes (the catalogue's filter list)."""
    return t.recipes.filter(F.col("active") == F.lit(True)).select("category").distinct()


def bom_unit_mismatches(t: Tables) -> DataFrame:
    """Recipe lines whose unit differs from their ingredient's stock unit (never converted)."""
    bom = bom_lines(t)
    return bom.filter(norm_unit("bom_unit") != norm_unit("stock_unit")).select(
        F.col("bom_line_id").alias("line_id"), "recipe_id", "ingredient_id",
        F.col("bom_unit").alias("line_unit"), F.col("stock_unit").alias("ingredient_unit"))


def order_cost_margin(t: Tables) -> DataFrame:
    """Per order with lines: revenue against the ingredient cost of its recipe lines."""
    ri = t.recipe_ingredients.select("recipe_id", "ingredient_id", F.col("quantity").alias("q"))
    cpu = t.ingredients.select(F.col("id").alias("ingredient_id"), "cost_per_unit")
    per_recipe = (ri.join(cpu, "ingredient_id", "left")
                  .groupBy("recipe_id")
                  .agg(money(F.sum(F.col("q") * zero_if_null("cost_per_unit", "decimal(12,4)")))
                       .alias("rc")))
    recipe_cost = (t.recipes.select(F.col("id").alias("recipe_id"))
                   .join(per_recipe, "recipe_id", "left")
                   .select("recipe_id", F.coalesce("rc", F.lit(0).cast("decimal(18,2)")).alias("rc")))
    lines = (t.order_items.select("order_id", "recipe_id", "quantity", "unit_price")
             .join(t.bake_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    # Units per (order, recipe) first, so the cost join sees each combination once.
    revenue = lines.groupBy("order_id").agg(
        F.sum(zero_if_null("quantity", "int") * F.col("unit_price")).cast("decimal(18,2)")
        .alias("revenue"))
    cost = (lines.filter(F.col("recipe_id").isNotNull())
            .groupBy("order_id", "recipe_id").agg(F.sum(qty1("quantity")).alias("units"))
            .join(recipe_cost, "recipe_id")
            .groupBy("order_id").agg(F.sum(F.col("units") * F.col("rc")).cast("decimal(18,2)")
                                     .alias("ingredient_cost")))
    out = revenue.join(cost, "order_id", "left").select(
        "order_id", "revenue",
        F.coalesce("ingredient_cost", F.lit(0).cast("decimal(18,2)")).alias("ingredient_cost"))
    gp = (F.col("revenue") - F.col("ingredient_cost")).cast("decimal(18,2)")
    return out.select(
        "order_id", "revenue", "ingredient_cost", gp.alias("gross_profit"),
        F.when(F.col("revenue") > 0, F.round(gp / F.col("revenue") * 100, 2).cast("double"))
        .alias("margin_pct"))


def tool_catalog(tools: DataFrame, q: str | None = None,
                 category: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(active tools filtered by name substring and category, ordered by category and name;
    the distinct categories of all active tools). The filters do not narrow the category list."""
    active = tools.filter(F.col("active") == F.lit(True))
    rows = active
    if q:
        rows = rows.filter(contains_ci("name", q))
    if category is not None:
        rows = rows.filter(F.col("category") == F.lit(category))
    order = [F.col("category").asc_nulls_first(), F.col("name").asc(), F.col("id").asc()]
    categories = active.select("category").distinct()
    return small_rank(rows, order).select("rank", "id", "name", "category", "quantity", "unit",
                                          "location"), categories
