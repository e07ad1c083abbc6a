"""Runnable planning and recipe jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.operators import catalog, forecast, reservations
from proofbox.operators import production as op
from proofbox.plans import FORECAST_START, REPORT_AS_OF
from proofbox.session import new_work_dir
from proofbox.sources.snapshots import write_tables
from proofbox.sources.tables import load_tables, read_records


def shopping_list(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
                  days: int = 7) -> DataFrame:
    return op.shopping_list(load_tables(spark, data_dir), as_of, days)


def daily_ingredient_demand(spark: SparkSession, data_dir: str,
                            as_of: str = REPORT_AS_OF) -> DataFrame:
    return op.daily_ingredient_demand(load_tables(spark, data_dir), as_of)


def reserve_stock(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reservations.reserve_stock(load_tables(spark, data_dir), as_of)


def forecast_demand(spark: SparkSession, data_dir: str, start: str = FORECAST_START) -> DataFrame:
    return forecast.forecast_demand(load_tables(spark, data_dir), start)


def prep_sheet(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
               days: int = 3) -> DataFrame:
    return op.prep_sheet(load_tables(spark, data_dir), as_of, days)


def production_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.production_sheet(load_tables(spark, data_dir))


def kitchen_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.kitchen_queue(load_tables(spark, data_dir))


def bake_summary(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return op.bake_summary(load_tables(spark, data_dir), as_of)


def recipe_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.recipe_costs(load_tables(spark, data_dir))


def recipe_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.recipe_margins(load_tables(spark, data_dir))


def recipe_catalog(spark: SparkSession, data_dir: str, category: str | None = None,
                   q: str | None = None) -> DataFrame:
    return op.recipe_catalog(load_tables(spark, data_dir), category, q)


def bom_unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.bom_unit_mismatches(load_tables(spark, data_dir))


def order_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.order_cost_margin(load_tables(spark, data_dir))


def production_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.production_tools(load_tables(spark, data_dir), read_records(spark, data_dir, "shop_lists", "recipe_tools"),
                               read_records(spark, data_dir, "shop_lists", "tools"))


def tool_catalog(spark: SparkSession, data_dir: str, q: str | None = "pan", category: str | None = None) -> DataFrame:
    return op.tool_catalog(read_records(spark, data_dir, "shop_lists", "tools"), q, category)[0]


def tool_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choices of the catalogue's category filter."""
    return op.tool_catalog(read_records(spark, data_dir, "shop_lists", "tools"))[1]


def load_nested_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recipe feed of the inbox into a snapshot of the catalogue; returns what was done to
    each recipe."""
    feed = read_records(spark, data_dir, "inbox", "recipe_feed").select(
        F.col("id").alias("pos"), "name", "category", F.lit("").alias("description"), "servings", "prep_mins", "bake_mins",
        "base_price", F.col("ingredients").cast(catalog.INGREDIENTS_TYPE).alias("ingredients"), "tools")
    tools, links = (read_records(spark, data_dir, "shop_lists", kind) for kind in ("tools", "recipe_tools"))
    loaded = catalog.load_nested_recipes(load_tables(spark, data_dir), feed, tools,
                                         links.select("id", "recipe_id", "tool_id", "notes"))
    folder = new_work_dir(spark, "recipe-feed")
    write_tables(spark, loaded, folder)
    return spark.read.parquet(f"{folder}/summary.parquet")
