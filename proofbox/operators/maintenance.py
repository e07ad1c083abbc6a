"""Table maintenance: constraint checks, schema conforming, natural-key inserts, change logs and
cascading deletes.

All of these are set operations keyed by a table's id or natural key (anti and semi joins,
``groupBy`` on the key), so they partition by that key and never bring a table to one place.
Rows that a change does not touch pass through untouched: change logs and delete lists are first
reduced to their distinct keys, which are what the big table is joined against.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofbox.functions.columns import strip_ws
from proofbox.session import new_work_dir
from proofbox.sources.schemas import FOREIGN_KEYS, NOT_NULL, ORDER_STATUSES, SCHEMAS
from proofbox.sources.tables import Tables

# Natural keys that must be unique besides ``id``.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "bake_orders": ("order_number",),
    "loyalty_members": ("customer_id",),
}
# The column holding the required display name of each table.
NAME_COLUMNS: dict[str, str] = {
    "suppliers": "name", "ingredients": "name", "recipes": "name", "employees": "name",
    "customers": "name", "order_items": "name", "bake_orders": "customer_name",
}
# Column defaults used when an older extract lacks a column or an insert leaves it out.
DEFAULTS: dict[str, dict[str, object]] = {
    "bake_orders": {"type": "custom", "status": "pending", "discount": "0.00",
                    "reminder_sent": False, "pickup_time": None, "special_notes": ""},
    "order_items": {"quantity": 1, "description": "", "customizations": ""},
    "ingredients": {"unit": "", "quantity": "0", "reorder_level": "0", "cost_per_unit": "0",
                    "location": "", "notes": ""},
    "customers": {"email": "", "phone": "", "address": "", "notes": ""},
    "loyalty_members": {"points": 0, "tier": "member", "source": "qr"},
    "recipes": {"category": "", "description": "", "servings": 1, "prep_mins": 0,
                "bake_mins": 0, "base_price": "0.00", "active": True, "image_url": ""},
    "recipe_ingredients": {"unit": ""},
    "suppliers": {"contact": "", "email": "", "phone": "", "address": "", "notes": "",
                  "active": True},
    "employees": {"role": "", "hourly_rate": "0.00", "active": True, "notes": ""},
}


def _violations(df: DataFrame, table: str, cond: Column, rule: str) -> DataFrame:
    return df.filter(cond).select(F.lit(table).alias("table_name"),
                                  F.col("id").cast("bigint").alias("row_id"),
                                  F.lit(rule).alias("rule"))


def _row_rules(table: str) -> list[tuple[str, Column]]:
    """Rules a single row can break on its own, as (rule, broken) pairs."""
    rules: list[tuple[str, Column]] = []
    nn = NOT_NULL.get(table, ())
    if nn:
        broken = F.lit(False)
        for c in nn:
            broken = broken | F.col(c).isNull()
        rules.append(("not_null", broken))
    name = NAME_COLUMNS.get(table)
    if name:
        rules.append(("required_name", F.coalesce(F.length(strip_ws(name)) == 0, F.lit(True))))
    if table == "bake_orders":
        rules.append(("status", F.coalesce(~F.col("status").isin(*ORDER_STATUSES), F.lit(True))))
        rules.append(("pickup_date", (F.col("type") == "online") & F.col("pickup_date").isNull()))
    if table == "recipe_ingredients":
        rules.append(("positive_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))))
    return rules


# Rows that one task sorts or counts by key, and keys of a parent table that each task gets whole.
ROWS_PER_TASK = 1_000_000


def _row_counts(t: Tables) -> dict[str, int]:
    tables = [getattr(t, name).select(F.lit(name).alias("name")) for name in SCHEMAS]
    counted = reduce(DataFrame.unionByName, tables).groupBy("name").count().collect()
    return dict.fromkeys(SCHEMAS, 0) | {row["name"]: row["count"] for row in counted}


def _tasks(rows: int) -> int:
    return -(-rows // ROWS_PER_TASK) or 1


def _orphans(child: DataFrame, ids: DataFrame, column: str, child_rows: int, parent_rows: int) -> DataFrame:
    """The rows of ``child`` whose ``column`` is not among the parent's ``ids``."""
    if parent_rows <= ROWS_PER_TASK:
        return child.join(F.broadcast(ids), column, "left_anti")
    tasks = _tasks(child_rows + parent_rows)
    return child.repartition(tasks, column).join(ids.repartition(tasks, column), column, "left_anti")


def check_constraints(t: Tables) -> DataFrame:
    """One row per distinct (table, row id, broken rule).

    Row-level rules of a table are evaluated in one pass (an array of the rules each row breaks,
    exploded); key uniqueness is an aggregation on the key; foreign keys are anti joins against the
    parent's ids. Keys are dealt out by number of rows: ids compress so well that tasks of an even
    size in bytes would hold tens of millions of them.
    """
    parts: list[DataFrame] = []
    rows = _row_counts(t)
    for table in SCHEMAS:
        df = getattr(t, table)
        rules = _row_rules(table)
        broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]),
                          lambda r: r.isNotNull())
        parts.append(df.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint")
                               .alias("row_id"), F.explode(broken).alias("rule")))
        for key in ("id",) + UNIQUE_KEYS.get(table, ()):
            # Every stored row counts, so an id stored twice is reported even for exact copies.
            keyed = df.select(*dict.fromkeys(("id", key))).filter(F.col(key).isNotNull()).repartition(_tasks(rows[table]), key)
            shared = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(key)
            parts.append(_violations(shared if key == "id" else keyed.join(shared, key, "left_semi"), table,
                                     F.lit(True), "unique"))
    for (table, column), parent in FOREIGN_KEYS.items():
        child = getattr(t, table).select("id", column).filter(F.col(column).isNotNull())
        ids = getattr(t, parent).select(F.col("id").alias(column))
        parts.append(_violations(_orphans(child, ids, column, rows[table], rows[parent]), table, F.lit(True),
                                 "foreign_key"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _default_column(field: T.StructField, value: object) -> Column:
    return F.lit(value).cast(field.dataType).alias(field.name)


def conform(batches: Iterable[DataFrame], schema: T.StructType,
            defaults: dict[str, object]) -> DataFrame:
    """Unite extracts of one table from different schema versions.

    Every column of ``schema`` is produced: a column an extract lacks gets its default (NULL when
    it has none); a column it has keeps its values, NULLs included, cast to the declared type.
    Columns that ``schema`` does not know are dropped. Applying it to its own output changes
    nothing.
    """
    out = None
    for df in batches:
        have = set(df.columns)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
                else _default_column(f, defaults.get(f.name)) for f in schema.fields]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no extracts to conform")
    return out


def insert_missing(target: DataFrame, incoming: DataFrame, keys: list[str],
                   normalize: bool = False, order: list[str] | None = None) -> DataFrame:
    """``target`` plus the incoming rows whose natural key it does not hold yet.

    Existing rows always win. Among incoming rows sharing a key, the first by the ``order``
    columns (default: lowest id) is inserted. With ``normalize`` a text key is compared trimmed and lower-cased
    (ingredient and tool names); the stored value is left as given.
    """
    def key_cols(df: DataFrame) -> list[Column]:
        return [(F.lower(strip_ws(k)) if normalize else F.col(k)).alias(f"_k{i}")
                for i, k in enumerate(keys)]

    knames = [f"_k{i}" for i in range(len(keys))]
    inc = incoming.select("*", *key_cols(incoming)).dropna(subset=knames)
    have = target.select(*key_cols(target)).dropna(subset=knames).distinct()
    fresh = inc.join(have, knames, "left_anti")
    first = (fresh.groupBy(*knames)
             .agg(F.min_by(F.struct(*[F.col(c) for c in incoming.columns]),
                           F.struct(*(order or ["id"]))).alias("_row"))
             .select("_row.*"))
    return target.unionByName(first.select(*target.columns))


# ---------------------------------------------------------------------------------------------
# Change logs
# ---------------------------------------------------------------------------------------------

INSERT, REPLACE, PATCH, DELETE, SOFT_DELETE, TOGGLE = (
    "insert", "replace", "patch", "delete", "soft_delete", "toggle")
_BASE_OPS = (INSERT, REPLACE, DELETE)


def change_log_schema(table_schema: T.StructType) -> T.StructType:
    """``seq`` orders the log; ``row`` carries values; ``fields`` names the columns a patch or
    insert supplies, or the column a toggle flips (a soft delete needs neither)."""
    return T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()), T.StructField("row", table_schema),
        T.StructField("fields", T.ArrayType(T.StringType()))])


def apply_changes(snapshot: DataFrame, changes: DataFrame, defaults: dict[str, object] | None = None,
                  soft_delete_column: str = "active") -> DataFrame:
    """The current rows after applying an ordered change log to a snapshot keyed by ``id``.

    Per id, in ``seq`` order: ``insert`` (unsupplied columns take their defaults) and ``replace``
    set the whole row; ``delete`` removes it; ``patch`` sets only the supplied columns;
    ``soft_delete`` sets ``soft_delete_column`` to false; ``toggle`` flips a boolean column.
    Patches and toggles of an id that does not exist are ignored. Each column ends as the last
    value set after the last whole-row operation, flipped once per toggle since that set.

    Only ids named in the log are regrouped; the other snapshot rows pass through untouched.
    Everything is an aggregation keyed by id (partial on the map side), so an id with a very long
    change log is combined in pieces and never gathered into one array.
    """
    defaults = defaults or {}
    fields = snapshot.schema.fields
    cols = [f.name for f in fields]
    spark = snapshot.sparkSession
    # The log is read several times (its ids, its rows, three aggregations); it is written once
    # to the job's work folder and read back.
    work = new_work_dir(spark, "apply-changes")
    changes.select("seq", "op", "id", "row", "fields").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    touched = changes.select("id").distinct()
    untouched = snapshot.join(touched, "id", "left_anti")
    # The snapshot row of a touched id enters as the earliest whole-row replacement.
    seeded = (snapshot.join(touched, "id", "left_semi")
              .select(F.lit(None).cast("long").alias("seq"), F.lit(REPLACE).alias("op"), "id",
                      F.struct(*cols).alias("row"), F.lit(None).cast("array<string>")
                      .alias("fields")))
    log = seeded.unionByName(changes.select("seq", "op", "id", "row", "fields"))
    # A NULL seq (the snapshot) sorts before every logged change.
    rank = F.coalesce(F.col("seq"), F.lit(-(2 ** 62)).cast("long"))
    log = log.withColumn("_rank", rank)

    def supplies(c: str) -> Column:
        return ((F.col("op") == PATCH) & F.coalesce(F.array_contains("fields", c), F.lit(False))) | (
            (F.col("op") == SOFT_DELETE) & F.lit(c == soft_delete_column))

    def value_of(f: T.StructField) -> Column:
        c = f.name
        supplied = F.col("fields").isNull() | F.coalesce(F.array_contains("fields", c), F.lit(False))
        insert_value = F.when(supplied, F.col(f"row.{c}")).otherwise(
            F.lit(defaults.get(c)).cast(f.dataType))
        return (F.when(F.col("op") == INSERT, insert_value)
                .when(F.col("op") == SOFT_DELETE, F.lit(False).cast(f.dataType)
                      if c == soft_delete_column else F.lit(None).cast(f.dataType))
                .otherwise(F.col(f"row.{c}")))

    # 1. Per id, the last whole-row operation (insert, replace or delete).
    bases = (log.filter(F.col("op").isin(*_BASE_OPS)).groupBy("id")
             .agg(F.max_by("op", "_rank").alias("_base_op"), F.max("_rank").alias("_base_rank")))
    live = bases.filter(F.col("_base_op") != DELETE)
    tail = log.join(live, "id").filter(F.col("_rank") >= F.col("_base_rank"))

    def sets(c: str) -> Column:
        return ((F.col("_rank") == F.col("_base_rank")) & F.col("op").isin(INSERT, REPLACE)) | (
            (F.col("_rank") > F.col("_base_rank")) & supplies(c))

    def toggles(c: str) -> Column:
        return (F.col("op") == TOGGLE) & F.coalesce(F.array_contains("fields", c), F.lit(False))

    # 2. Per id and column, the last value set at or after that operation, and when.
    last_set = tail.groupBy("id").agg(*[
        agg for f in fields for agg in (
            F.max_by(value_of(f), F.when(sets(f.name), F.col("_rank"))).alias(f"_v_{f.name}"),
            F.max(F.when(sets(f.name), F.col("_rank"))).alias(f"_r_{f.name}"))])
    flags = [f.name for f in fields if isinstance(f.dataType, T.BooleanType)]
    current = live.join(last_set, "id")
    if flags:
        # 3. Per id and boolean column, the toggles after its last set.
        flips = tail.join(last_set.select("id", *[f"_r_{c}" for c in flags]), "id").groupBy("id").agg(*[
            F.count(F.when(toggles(c) & (F.col("_rank") > F.col(f"_r_{c}")), F.lit(1)))
            .alias(f"_t_{c}") for c in flags])
        current = current.join(flips, "id", "left")

    def final_value(f: T.StructField) -> Column:
        value = F.col(f"_v_{f.name}")
        if f.name in flags:
            odd = F.coalesce(F.col(f"_t_{f.name}"), F.lit(0)) % 2 == 1
            value = F.when(odd, ~F.coalesce(value, F.lit(False))).otherwise(value)
        return value.cast(f.dataType).alias(f.name)

    return untouched.unionByName(current.select(*[final_value(f) for f in fields]))


# ---------------------------------------------------------------------------------------------
# Cascading deletes
# ---------------------------------------------------------------------------------------------

# Child tables removed with a parent, and tables whose references block a delete.
CASCADES: dict[str, tuple[tuple[str, str], ...]] = {
    "bake_orders": (("order_items", "order_id"), ("receipts", "order_id")),
    "ingredients": (("recipe_ingredients", "ingredient_id"),),
    "recipes": (("recipe_ingredients", "recipe_id"),),
}
BLOCKERS: dict[str, tuple[tuple[str, str], ...]] = {
    "recipes": (("order_items", "recipe_id"),),
}


def cascade_delete(t: Tables, table: str, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove rows of ``table`` whose id is in ``ids`` (column ``id``) and their dependent rows.

    Ids still referenced by a blocking table are not removed and are returned as
    ``(id, blocked_by)``. Returns the new contents of every affected table and the blocked ids.
    """
    wanted = ids.select("id").distinct()
    blocked = None
    for child, column in BLOCKERS.get(table, ()):
        refs = getattr(t, child).select(F.col(column).alias("id")).dropna()
        b = wanted.join(refs, "id", "left_semi").withColumn("blocked_by", F.lit(child))
        blocked = b if blocked is None else blocked.unionByName(b)
    if blocked is None:
        blocked = wanted.limit(0).withColumn("blocked_by", F.lit(None).cast("string"))
    doomed = wanted.join(blocked.select("id"), "id", "left_anti")
    out = {table: getattr(t, table).join(doomed, "id", "left_anti")}
    for child, column in CASCADES.get(table, ()):
        out[child] = getattr(t, child).join(doomed.select(F.col("id").alias(column)), column,
                                            "left_anti")
    return out, blocked
