import re

import pytest
from pyspark.sql import functions as F

from proofbox.operators import maintenance as mt
from proofbox.oracle import reference_sql
from proofbox.plans import maintenance as plans
from proofbox.session import new_work_dir
from proofbox.sources.export import read_manifest
from proofbox.sources.schemas import SCHEMAS
from proofbox.sources.tables import load_tables
from tests.builders import frame, tables
from tests.compare import assert_same, duck

NAMES = ["check_constraints", "cascade_delete_orders", "export_snapshot"]


def _text_as_blank(df):
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def test_export_then_ingest_round_trip(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    work = new_work_dir(spark, "round-trip")
    plans.export_tables(t, f"{work}/export", "2025-06-30 18:00:00")
    manifest = read_manifest(spark, f"{work}/export")
    assert manifest["as_of"].startswith("2025-06-30T18:00:00")
    report = {r.table_name: r for r in plans.ingest_export(spark, f"{work}/export", f"{work}/in").collect()}
    for name in SCHEMAS:
        r = report[name]
        assert r.rejected_rows == 0 and r.loaded_rows == r.source_rows == manifest["tables"][name]
        loaded = spark.read.parquet(f"{work}/in/{name}.parquet")
        assert _text_as_blank(getattr(t, name)).exceptAll(loaded).count() == 0
        assert loaded.exceptAll(_text_as_blank(getattr(t, name))).count() == 0


def test_ingest_rejects_bad_rows_and_reports_missing_files(spark, tmp_path):
    folder = str(tmp_path / "export")
    # Made-up rows with a bad amount and a missing never-null order id.
    csv = ("id,order_id,amount,method,payment_ref,notes,created\n"
           "1,10,5.00,cash,,\"a, \"\"quoted\"\"\nnote\",2025-06-01 10:00:00\n"
           "2,10,abc,card,r1,,2025-06-01T10:00:00.123456\n"
           "3,,1.00,card,r2,,2025-06-01 10:00:00\n")
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "receipts.csv").write_text(csv)
    report = {r.table_name: r for r in plans.ingest_export(spark, folder, str(tmp_path / "in")).collect()}
    r = report["receipts"]
    assert (r.source_rows, r.loaded_rows, r.rejected_rows, r.missing) == (3, 1, 2, False)
    assert report["suppliers"].missing and report["suppliers"].source_rows == 0
    good = spark.read.parquet(str(tmp_path / "in" / "receipts.parquet")).collect()[0]
    assert good.notes == 'a, "quoted"\nnote' and good.payment_ref == ""
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "in" / "rejects.parquet")).collect())
    assert reasons == ["missing:order_id", "unparseable:amount"]


def test_conform_fills_defaults_and_is_idempotent(spark, sf0001):
    o = load_tables(spark, sf0001).bake_orders
    old = o.filter("id % 2 = 0").drop("discount", "reminder_sent", "pickup_time")
    new = o.filter("id % 2 = 1")
    out = mt.conform([old, new], SCHEMAS["bake_orders"], mt.DEFAULTS["bake_orders"])
    assert out.count() == o.count() and out.columns == o.columns
    again = mt.conform([out], SCHEMAS["bake_orders"], mt.DEFAULTS["bake_orders"])
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0
    evens = out.filter("id % 2 = 0")
    assert evens.filter("discount != 0 or reminder_sent or pickup_time is not null").count() == 0


def test_insert_missing_keeps_existing_rows(spark):
    # Made-up ingredients for the test.
    target = frame(spark, "ingredients", [{"id": 1, "name": "Flour", "unit": "kg"}])
    incoming = frame(spark, "ingredients", [
        {"id": 7, "name": " flour ", "unit": "lb"}, {"id": 9, "name": "Sugar", "unit": "kg"},
        {"id": 8, "name": "sugar", "unit": "g"}, {"id": 10, "name": None}])
    out = {r.id: (r.name, r.unit) for r in mt.insert_missing(target, incoming, ["name"], normalize=True).collect()}
    assert out == {1: ("Flour", "kg"), 8: ("sugar", "g")}


def test_apply_changes_sequence(spark):
    # Made-up snapshot and change log for the test.
    schema = SCHEMAS["employees"]
    snap = frame(spark, "employees", [
        {"id": 1, "name": "Ana", "role": "baker", "active": True},
        {"id": 2, "name": "Bo", "role": "cashier", "active": True},
        {"id": 3, "name": "Cy", "role": "driver", "active": True}])
    log = spark.createDataFrame([
        (1, "patch", 1, {"name": "Ana B", "role": None}, ["name"]),
        (2, "toggle", 1, None, ["active"]),
        (3, "toggle", 1, None, ["active"]),
        (4, "toggle", 1, None, ["active"]),
        (5, "delete", 2, None, None),
        (6, "insert", 4, {"id": 4, "name": "Di"}, ["id", "name"]),
        (7, "soft_delete", 3, None, None),
        (8, "patch", 9, {"name": "ghost"}, ["name"]),
        (9, "insert", 2, {"id": 2, "name": "Bo 2", "role": "owner", "active": False}, None),
        (10, "patch", 4, {"role": "manager"}, ["role"]),
    ], mt.change_log_schema(schema))
    out = {r.id: (r.name, r.role, r.active) for r in
           mt.apply_changes(snap, log, mt.DEFAULTS["employees"]).collect()}
    assert out == {1: ("Ana B", "baker", False), 2: ("Bo 2", "owner", False),
                   3: ("Cy", "driver", False), 4: ("Di", "manager", True)}


def test_cascade_delete_blocks_referenced_recipes(spark):
    # Made-up recipes and lines for the test.
    t = tables(spark, recipes=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}],
               recipe_ingredients=[{"id": 1, "recipe_id": 1, "ingredient_id": 1, "quantity": 1},
                                   {"id": 2, "recipe_id": 2, "ingredient_id": 1, "quantity": 1}],
               order_items=[{"id": 1, "order_id": 1, "recipe_id": 1, "name": "A", "unit_price": 1}])
    new, blocked = mt.cascade_delete(t, "recipes", spark.createDataFrame([(1,), (2,)], "id bigint"))
    assert [r.id for r in blocked.collect()] == [1]
    assert [r.id for r in new["recipes"].collect()] == [1]
    assert [r.id for r in new["recipe_ingredients"].collect()] == [1]


def _apply_by_loop(snapshot, log, defaults):
    rows = {r["id"]: dict(r) for r in snapshot}
    for seq, op, rid, row, fields in sorted(log, key=lambda c: c[0]):
        if op == "insert":
            new = {k: (row.get(k) if fields is None or k in fields else defaults.get(k)) for k in row}
            rows[rid] = new
        elif op == "replace":
            rows[rid] = dict(row)
        elif op == "delete":
            rows.pop(rid, None)
        elif rid in rows:
            if op == "patch":
                for k in fields:
                    rows[rid][k] = row.get(k)
            elif op == "soft_delete":
                rows[rid]["active"] = False
            elif op == "toggle":
                rows[rid]["active"] = not bool(rows[rid]["active"])
    return rows


@pytest.mark.parametrize("seed", [3, 5, 8, 13])
def test_apply_changes_matches_a_loop(spark, seed):
    # Made-up employees and a random change log for the test.
    import random
    rnd = random.Random(seed)
    names = ["A", "B", None, "C"]
    snapshot = [{"id": i, "name": rnd.choice(names), "role": "baker", "hourly_rate": None,
                 "active": rnd.choice([True, False, None])} for i in range(1, 5)]
    keys = ["id", "name", "email", "phone", "role", "hourly_rate", "active", "notes", "created"]
    log = []
    for seq in range(1, 61):
        rid = rnd.randint(1, 7)
        op = rnd.choice(["insert", "replace", "patch", "delete", "soft_delete", "toggle", "toggle"])
        row = {k: None for k in keys}
        row.update(id=rid, name=rnd.choice(names), role=rnd.choice(["cashier", None]),
                   active=rnd.choice([True, False, None]))
        fields = None
        if op == "patch":
            fields = rnd.sample(["name", "role", "active"], rnd.randint(1, 3))
        elif op == "toggle":
            fields = ["active"]
        elif op == "insert" and rnd.random() < 0.5:
            fields = ["id", "name"]
        log.append((seq, op, rid, row, fields))
    snap = frame(spark, "employees", snapshot)
    full = [{k: r.get(k) for k in keys} for r in snapshot]
    defaults = {"role": "", "active": True, "notes": "", "email": "", "phone": ""}
    expected = _apply_by_loop(full, log, defaults)
    changes = spark.createDataFrame(log, mt.change_log_schema(SCHEMAS["employees"]))
    got = {r.id: (r.name, r.role, r.active) for r in mt.apply_changes(snap, changes, defaults).collect()}
    assert got == {k: (v["name"], v["role"], v["active"]) for k, v in expected.items()}


def test_constraint_keys_are_dealt_out_by_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(mt, "ROWS_PER_TASK", 1000)
    found = plans.check_constraints(spark, sf001)
    assert assert_same(found, duck(sf001), reference_sql("check_constraints")) > 0
    lines = load_tables(spark, sf001).order_items.count()
    tasks = re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\), REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())
    assert str(-(-lines // 1000)) in tasks
