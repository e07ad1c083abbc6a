"""Stock status, reorder suggestions and supplier views over the ingredient catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import money, stock_state_level
from proofbox.functions.ranking import small_rank
from proofbox.sources.tables import Tables

# Reorder up to this multiple of the reorder level.
REORDER_MULTIPLE = "1.5"


def stock_status(t: Tables) -> DataFrame:
    """Every ingredient with its supplier's name and OUT / LOW / OK state, by name then id."""
    sup = t.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    ing = t.ingredients.select("id", "name", "unit", "quantity", "reorder_level", "supplier_id")
    out = ing.join(sup, "supplier_id", "left").select(
        "id", "name", "unit", "quantity", "reorder_level", "supplier_name",
        stock_state_level(F.col("quantity"), F.col("reorder_level")).alias("state"))
    return small_rank(out, [F.col("name").asc_nulls_last(), F.col("id").asc()]).select(
        "rank", "id", "name", "unit", "quantity", "reorder_level", "supplier_name", "state")


def low_stock(t: Tables, exclude_negative: bool = False) -> DataFrame:
    """Ingredients at or below their reorder level, lowest stock first."""
    ing = t.ingredients.filter(F.col("quantity") <= F.col("reorder_level"))
    if exclude_negative:
        ing = ing.filter(F.col("quantity") >= 0)
    ing = ing.select("id", "name", "unit", "quantity", "reorder_level",
                     (F.col("reorder_level") - F.col("quantity")).cast("decimal(18,4)").alias("shortfall"))
    return small_rank(ing, [F.col("quantity").asc(), F.col("id").asc()]).select(
        "rank", "id", "name", "unit", "quantity", "reorder_level", "shortfall")


def active_suppliers(t: Tables) -> DataFrame:
    return t.suppliers.filter(F.col("active") == F.lit(True))


def latest_purchase_prices(po_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Newest purchase-line price per ingredient (any supplier, any status)."""
    lines = po_items.join(purchase_orders.select(F.col("id").alias("po_id"), "created"), "po_id")
    return lines.groupBy("ingredient_id").agg(
        F.max_by("unit_cost", F.struct("created", "id")).alias("last_price"))


def reorder_suggestions(t: Tables, last_prices: DataFrame | None = None) -> DataFrame:
    """Per active supplier, the ingredients at or below a positive reorder level, with the
    quantity to order (up to 1.5 x level, at least 1) and its estimated cost."""
    sup = active_suppliers(t).select(F.col("id").alias("supplier_id"),
                                     F.col("name").alias("supplier_name"))
    ing = t.ingredients.filter((F.col("reorder_level") > 0)
                               & (F.col("quantity") <= F.col("reorder_level")))
    rows = ing.join(sup, "supplier_id").select(
        "supplier_id", "supplier_name", F.col("id").alias("ingredient_id"),
        F.col("name").alias("ingredient_name"), "unit", "quantity", "reorder_level", "cost_per_unit")
    cost = F.when(F.col("cost_per_unit") > 0, F.col("cost_per_unit")).otherwise(
        F.lit(0).cast("decimal(12,4)"))
    if last_prices is not None:
        rows = rows.join(last_prices, "ingredient_id", "left")
        price = F.when(F.col("last_price") != 0, F.col("last_price")).otherwise(cost)
    else:
        price = cost
    qty = F.greatest(F.lit(1).cast("decimal(18,1)"),
                     F.round(F.lit(REORDER_MULTIPLE).cast("decimal(2,1)") * F.col("reorder_level")
                             - F.col("quantity"), 1)).cast("decimal(18,1)")
    return rows.select(
        "supplier_id", "supplier_name", "ingredient_id", "ingredient_name", "unit", "quantity",
        "reorder_level", qty.alias("order_qty"), price.cast("decimal(12,4)").alias("unit_price")
    ).withColumn("est_cost", money(F.col("order_qty") * F.col("unit_price")))


def supplier_spend(t: Tables, received_totals: DataFrame | None = None) -> DataFrame:
    """Spend per active supplier: received purchase orders when positive, else stock value."""
    sup = active_suppliers(t).select(F.col("id").alias("supplier_id"),
                                     F.col("name").alias("supplier_name"))
    per = t.ingredients.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("ingredient_count"),
        F.sum(F.when(F.col("cost_per_unit") > 0, F.col("quantity") * F.col("cost_per_unit")))
        .alias("value"))
    stock_value = F.coalesce(money(F.col("value")), F.lit(0).cast("decimal(18,2)"))
    out = sup.join(per, "supplier_id", "left")
    if received_totals is not None:
        out = out.join(received_totals.select("supplier_id", "received"), "supplier_id", "left")
        use_po = F.coalesce(F.col("received") > 0, F.lit(False))
        spend = F.when(use_po, F.col("received").cast("decimal(18,2)")).otherwise(stock_value)
        basis = F.when(use_po, "purchase_orders").otherwise("stock_value")
    else:
        spend, basis = stock_value, F.lit("stock_value")
    return out.select("supplier_id", "supplier_name",
                      F.coalesce("ingredient_count", F.lit(0)).cast("bigint").alias("ingredient_count"),
                      spend.alias("spend"), basis.alias("basis"))


_ORDER_STRUCT = "array<struct<id:bigint,status:string,total:decimal(18,2)>>"


def supplier_history(t: Tables, recent_orders: DataFrame | None = None) -> DataFrame:
    """Active suppliers by name, each with its ingredients nested (and its newest purchase
    orders when a purchase-order table is supplied: ``supplier_id``, ``recent_orders``)."""
    ing = (t.ingredients.groupBy("supplier_id")
           .agg(F.sort_array(F.collect_list(F.struct(
               "name", "id", "unit", "quantity", "cost_per_unit"))).alias("ing")))
    as_struct = F.transform("ing", lambda x: F.struct(
        x["id"].alias("id"), x["name"].alias("name"), x["unit"].alias("unit"),
        x["quantity"].alias("quantity"), x["cost_per_unit"].alias("cost_per_unit")))
    sup = active_suppliers(t).select(F.col("id").alias("supplier_id"), "name", "contact", "email", "phone")
    out = sup.join(ing, "supplier_id", "left")
    if recent_orders is not None:
        out = out.join(recent_orders, "supplier_id", "left")
        orders = F.coalesce(F.col("recent_orders"), F.array().cast(_ORDER_STRUCT))
    else:
        orders = F.array().cast(_ORDER_STRUCT)
    empty = F.array().cast("array<struct<id:bigint,name:string,unit:string,"
                           "quantity:decimal(18,4),cost_per_unit:decimal(12,4)>>")
    out = out.select("supplier_id", "name", "contact", "email", "phone",
                     F.coalesce(as_struct, empty).alias("ingredients"), orders.alias("recent_orders"))
    return small_rank(out, [F.col("name").asc_nulls_last(), F.col("supplier_id").asc()]).select(
        "rank", "supplier_id", "name", "contact", "email", "phone", "ingredients", "recent_orders")
