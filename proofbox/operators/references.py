"""Resolving free-text commands to the order or ingredient they mean.

An order command matches an order by exact order number or by a case-insensitive substring of
the customer name; an ingredient command matches a substring of the ingredient name. The first
match (lowest id) wins; commands that match nothing are returned with no id.

Substring matching is an exact n-gram index join, never a cross join of commands and names:
every distinct lower-cased name is exploded into its substrings of one to three characters.
A term of up to three characters joins that index directly. A longer term is joined on the
*rarest* of its trigrams (the one held by the fewest names), and each candidate is then checked
with a full ``contains``. The cost follows the candidates, not commands times names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.sources.tables import Tables

GRAM = 3
COMMAND_SCHEMA = "command_id long, kind string, text string"


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of length ``n`` (empty when the text is shorter)."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(0))),
        lambda i: F.substring(text, i, n)))


def _name_index(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gram index of distinct names, trigram frequencies). ``targets``: id, name_key."""
    names = targets.groupBy("name_key").agg(F.min("id").alias("first_id"))
    all_grams = F.array_distinct(F.flatten(F.array(
        *[F.filter(_grams(F.col("name_key"), n), lambda g: F.length(g) == n)
          for n in range(1, GRAM + 1)])))
    index = names.select("name_key", "first_id", F.explode(all_grams).alias("gram"))
    freq = index.filter(F.length("gram") == GRAM).groupBy("gram").agg(
        F.count(F.lit(1)).alias("holders"))
    return index, freq


def substring_matches(terms: DataFrame, targets: DataFrame) -> DataFrame:
    """For every distinct ``term`` the lowest target id whose ``name_key`` contains it.

    ``terms``: term (already lower-cased); ``targets``: id, name_key (lower-cased)."""
    index, freq = _name_index(targets)
    terms = terms.select("term").distinct().filter(F.length("term") > 0)
    short = terms.filter(F.length("term") <= GRAM)
    short_hits = (short.join(index, short["term"] == index["gram"])
                  .groupBy("term").agg(F.min("first_id").alias("match_id")))
    long = terms.filter(F.length("term") > GRAM)
    choice = (long.select("term", F.explode(_grams(F.col("term"), GRAM)).alias("gram"))
              .join(freq, "gram", "left")
              .groupBy("term").agg(
                  F.min_by("gram", F.coalesce("holders", F.lit(0))).alias("gram"),
                  F.min(F.coalesce("holders", F.lit(0))).alias("_least")))
    # A trigram no name holds means no name can contain the term.
    candidates = choice.filter(F.col("_least") > 0).join(index, "gram")
    long_hits = (candidates.filter(F.instr("name_key", F.col("term")) > 0)
                 .groupBy("term").agg(F.min("first_id").alias("match_id")))
    return short_hits.unionByName(long_hits)


def resolve_references(t: Tables, commands: DataFrame) -> DataFrame:
    """``commands``: command_id, kind ('order' or 'ingredient'), text. Returns every command with
    ``resolved_id`` (NULL for a miss) and how it matched."""
    c = commands.withColumn("term", F.lower(F.trim("text")))
    orders = t.bake_orders
    order_terms = c.filter(F.col("kind") == "order")
    by_number = (order_terms.join(orders.select(F.col("order_number").alias("_num"), "id"),
                                  F.trim(order_terms["text"]) == F.col("_num"))
                 .groupBy("command_id").agg(F.min("id").alias("number_id")))
    by_name = substring_matches(order_terms, orders.select(
        "id", F.lower("customer_name").alias("name_key"))).withColumnRenamed("match_id", "name_id")
    ing_terms = c.filter(F.col("kind") == "ingredient")
    by_ing = substring_matches(ing_terms, t.ingredients.select(
        "id", F.lower("name").alias("name_key"))).withColumnRenamed("match_id", "ingredient_id")
    out = (c.join(by_number, "command_id", "left")
           .join(by_name.withColumnRenamed("term", "_t1"),
                 (F.col("term") == F.col("_t1")) & (F.col("kind") == "order"), "left")
           .join(by_ing.withColumnRenamed("term", "_t2"),
                 (F.col("term") == F.col("_t2")) & (F.col("kind") == "ingredient"), "left"))
    order_id = F.least("number_id", "name_id")
    resolved = F.when(F.col("kind") == "order", order_id).when(
        F.col("kind") == "ingredient", F.col("ingredient_id"))
    how = (F.when(F.col("kind") == "ingredient",
                  F.when(F.col("ingredient_id").isNotNull(), F.lit("ingredient_name")))
           .when(F.col("number_id").isNotNull() & (F.col("number_id") == order_id),
                 F.lit("order_number"))
           .when(F.col("name_id").isNotNull(), F.lit("customer_name")))
    return out.select("command_id", "kind", "text", resolved.alias("resolved_id"),
                      how.alias("matched_by"))
