"""Catalogue loading: a nested recipe feed flattened into recipes, ingredient lines and tool
links.

Feed rows: name, category, description, servings, prep_mins, bake_mins, base_price,
ingredients (array of name, quantity, unit) and tools (array of tool names), optionally ``pos``
(the row's place in the feed). Names resolve to
ids by exact match (the lowest id when a name is stored twice; tools only when active).
Unknown names are reported and skipped. A recipe name that is new is inserted with every line
and link that resolves; an existing recipe gains ingredient lines only when it has none, and
tool links only when it has none. All resolution is done with equi-joins on the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.functions.ranking import global_rank
from proofbox.sources.tables import Tables

INGREDIENTS_TYPE = "array<struct<name:string,quantity:decimal(18,4),unit:string>>"
FEED_SCHEMA = ("name string, category string, description string, servings int, prep_mins int, "
               "bake_mins int, base_price decimal(18,2), "
               f"ingredients {INGREDIENTS_TYPE}, "
               "tools array<string>")


def load_nested_recipes(t: Tables, feed: DataFrame, tools: DataFrame,
                        recipe_tools: DataFrame) -> dict[str, DataFrame]:
    """New ``recipes``, ``recipe_ingredients`` and ``recipe_tools`` tables, the ``skipped``
    names and a per-recipe ``summary`` (inserted, repaired or unchanged). Feed rows without a name
    are not loaded."""
    recipes, feed = t.recipes, feed.filter(F.col("name").isNotNull())
    by_name = recipes.groupBy("name").agg(F.min("id").alias("recipe_id"))
    # A name given twice in the feed loads once: the first by feed position (``pos`` when the feed
    # has it), else a fixed choice among the copies, so reruns agree.
    cols = [c for c in feed.columns if c != "name"]
    order = F.struct(*(["pos"] if "pos" in feed.columns else []), *cols)
    once = feed.groupBy("name").agg(F.min_by(F.struct(*cols), order).alias("_f")).select(
        "name", "_f.*")
    f = (once.join(by_name, "name", "left")
         .withColumn("_new", F.col("recipe_id").isNull()))
    top = recipes.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    # New recipes take ids after the highest existing id, in name order.
    new_ids = (global_rank(f.filter("_new").select("name"), [F.col("name").asc()], "_pos")
               .crossJoin(top).select("name", (F.col("_top") + F.col("_pos")).alias("_new_id")))
    f = f.join(new_ids, "name", "left").withColumn("recipe_id", F.coalesce("recipe_id", "_new_id"))

    has_lines = t.recipe_ingredients.select("recipe_id").distinct().withColumn("_has_lines", F.lit(True))
    has_tools = recipe_tools.select("recipe_id").distinct().withColumn("_has_tools", F.lit(True))
    f = (f.join(has_lines, "recipe_id", "left").join(has_tools, "recipe_id", "left")
         .withColumn("_take_lines", F.col("_new") | F.col("_has_lines").isNull())
         .withColumn("_take_tools", F.col("_new") | F.col("_has_tools").isNull()))

    ing_ids = t.ingredients.groupBy("name").agg(F.min("id").alias("ingredient_id"))
    lines = f.filter("_take_lines").select(
        "recipe_id", F.col("name").alias("recipe_name"),
        F.posexplode("ingredients").alias("_pos", "_l")).select(
        "recipe_id", "recipe_name", "_pos", F.col("_l.name").alias("ingredient_name"),
        F.col("_l.quantity").alias("quantity"), F.col("_l.unit").alias("unit"))
    lines = lines.join(ing_ids.withColumnRenamed("name", "ingredient_name"), "ingredient_name", "left")
    tool_ids = (tools.filter(F.col("active") == F.lit(True)).groupBy("name")
                .agg(F.min("id").alias("tool_id")))
    links = (f.filter("_take_tools").select("recipe_id", F.col("name").alias("recipe_name"),
                                            F.explode("tools").alias("tool_name"))
             .join(tool_ids.withColumnRenamed("name", "tool_name"), "tool_name", "left"))

    skipped = (lines.filter(F.col("ingredient_id").isNull()).select(
        "recipe_name", F.lit("ingredient").alias("kind"), F.col("ingredient_name").alias("name"))
        .unionByName(links.filter(F.col("tool_id").isNull()).select(
            "recipe_name", F.lit("tool").alias("kind"), F.col("tool_name").alias("name"))))

    ri_top = t.recipe_ingredients.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_t"))
    # New ids continue after the highest existing id, in (recipe, position) order.
    new_lines = global_rank(lines.filter(F.col("ingredient_id").isNotNull()),
                            [F.col("recipe_id").asc(), F.col("_pos").asc()], "_r").crossJoin(
        ri_top).select((F.col("_t") + F.col("_r")).alias("id"), "recipe_id", "ingredient_id",
                       "quantity", F.coalesce("unit", F.lit("")).alias("unit"))
    rt_top = recipe_tools.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_t"))
    new_links = global_rank(links.filter(F.col("tool_id").isNotNull()).select(
        "recipe_id", "tool_id").distinct(), [F.col("recipe_id").asc(), F.col("tool_id").asc()],
        "_r").crossJoin(rt_top).select((F.col("_t") + F.col("_r")).alias("id"), "recipe_id",
                                       "tool_id", F.lit("").alias("notes"))
    new_recipes = f.filter("_new").select(
        F.col("recipe_id").alias("id"), "name", F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("description", F.lit("")).alias("description"), "servings", "prep_mins",
        "bake_mins", "base_price", F.lit(True).alias("active"), F.lit("").alias("image_url"),
        F.lit(None).cast("timestamp").alias("created"))

    added = new_lines.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("lines_added"))
    linked = new_links.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("tools_added"))
    missing = skipped.groupBy(F.col("recipe_name").alias("name")).agg(
        F.count(F.lit(1)).alias("names_skipped"))
    summary = (f.join(added, "recipe_id", "left").join(linked, "recipe_id", "left")
               .join(missing, "name", "left")
               .select("name", "recipe_id",
                       F.when(F.col("_new"), F.lit("inserted"))
                       .when(F.coalesce("lines_added", "tools_added").isNotNull(), F.lit("repaired"))
                       .otherwise(F.lit("unchanged")).alias("action"),
                       F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
                       F.coalesce("tools_added", F.lit(0)).cast("bigint").alias("tools_added"),
                       F.coalesce("names_skipped", F.lit(0)).cast("bigint").alias("names_skipped")))
    return {
        "recipes": recipes.unionByName(new_recipes.select(*recipes.columns)),
        "recipe_ingredients": t.recipe_ingredients.unionByName(new_lines),
        "recipe_tools": recipe_tools.unionByName(new_links.select(*recipe_tools.columns)),
        "skipped": skipped,
        "summary": summary,
    }
