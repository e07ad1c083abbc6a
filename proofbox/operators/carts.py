"""Web carts priced into order lines.

A cart always gives one cake line: quantity 1, priced at its size plus its add-ons (an unknown
name costs 0, a repeated add-on counts twice), named for the kitchen by its flavour, with all choices
in its description. Each drink and treat gives a line only when its total
(price times quantity, quantity 1 when missing) is above zero. Prices come from a catalogue of
``(kind, name, price, pos)`` rows; a saved list of a kind replaces that kind's list whole, and a
name listed twice takes its later price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import has_text

CART_SCHEMA = ("cart_id long, size string, flavor string, occasion string, addons array<string>, "
               "message_text string, notes string, "
               "drinks array<struct<name:string,qty:int>>, treats array<struct<name:string,qty:int>>")
CATALOG_SCHEMA = "kind string, name string, price decimal(18,2), pos long"
#: A cake's choices in the order in which the kitchen takes them up.
CHOICES = {"flavor": "flavour", "size": "size", "notes": "request", "occasion": "for", "message_text": "icing text"}


def effective_prices(catalog: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """One price per (kind, name) after saved lists replace whole kinds."""
    prices = catalog
    if overrides is not None:
        kinds = overrides.select("kind").distinct()
        prices = catalog.join(kinds, "kind", "left_anti").unionByName(overrides.select(*catalog.columns))
    return prices.groupBy("kind", "name").agg(F.max_by("price", "pos").alias("price"))


def _choice(column: str, label: str) -> Column:
    return F.when(has_text(column), F.concat(F.lit(f"{label} "), F.trim(column)))


def price_carts(carts: DataFrame, catalog: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Priced order lines: cart_id, line_no, kind, name, description, quantity, unit_price, total."""
    prices = effective_prices(catalog, overrides)

    def kind_prices(kind: str, key: str) -> DataFrame:
        return prices.filter(F.col("kind") == kind).select(F.col("name").alias(key),
                                                           F.col("price").alias(f"{key}_price"))

    addon_sum = (carts.select("cart_id", F.explode("addons").alias("addon"))
                 .join(kind_prices("addon", "addon"), "addon", "left")
                 .groupBy("cart_id").agg(F.sum(F.coalesce("addon_price", F.lit(0))).alias("_addons")))
    extras_chosen = F.when(F.size("addons") > 0, F.concat(F.lit("with "), F.array_join("addons", " and ")))
    name = F.concat_ws(" ", F.when(has_text("flavor"), F.trim("flavor")), F.lit("cake to order"))
    description = F.concat_ws("; ", *(_choice(c, label) for c, label in CHOICES.items()), extras_chosen)
    unit = (F.coalesce("size_price", F.lit(0)) + F.coalesce("_addons", F.lit(0))).cast("decimal(18,2)")
    cakes = (carts.join(kind_prices("size", "size"), "size", "left")
             .join(addon_sum, "cart_id", "left")
             .select("cart_id", F.lit(1).alias("line_no"), F.lit("cake").alias("kind"),
                     name.alias("name"), description.alias("description"),
                     F.lit(1).alias("quantity"), unit.alias("unit_price"), unit.alias("total")))

    def extras(kind: str, column: str, offset: Column) -> DataFrame:
        items = carts.select("cart_id", offset.alias("_offset"),
                             F.posexplode(column).alias("_pos", "_item"))
        items = items.select("cart_id", "_offset", "_pos", F.col("_item.name").alias("item"),
                             F.coalesce(F.col("_item.qty"), F.lit(1)).alias("quantity"))
        priced = items.join(kind_prices(kind, "item"), "item", "left").withColumn(
            "_price", F.coalesce("item_price", F.lit(0)).cast("decimal(18,2)"))
        total = F.round(F.col("_price") * F.col("quantity"), 2).cast("decimal(18,2)")
        return priced.filter(total > 0).select(
            "cart_id", (F.col("_offset") + F.col("_pos") + 2).cast("int").alias("line_no"),
            F.lit(kind).alias("kind"), F.col("item").alias("name"),
            F.lit(None).cast("string").alias("description"), "quantity",
            F.col("_price").alias("unit_price"), total.alias("total"))

    drinks = extras("drink", "drinks", F.lit(0))
    treats = extras("treat", "treats", F.coalesce(F.size("drinks"), F.lit(0)))
    return cakes.unionByName(drinks).unionByName(treats)
