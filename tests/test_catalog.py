"""Nested recipe loading on made-up rows."""

from decimal import Decimal

import pytest

from proofbox.operators import catalog
from proofbox.plans import production
from proofbox.sources.tables import load_tables, read_records
from tests.builders import tables


def test_load_nested_recipes(spark):
    # Made-up catalogue, tools and feed for the test.
    t = tables(spark,
               recipes=[{"id": 1, "name": "Old cake"}, {"id": 2, "name": "Bare bun"}],
               ingredients=[{"id": 5, "name": "Flour"}, {"id": 3, "name": "Flour"}, {"id": 7, "name": "Egg"}],
               recipe_ingredients=[{"id": 10, "recipe_id": 1, "ingredient_id": 7, "quantity": 2}])
    tools = spark.createDataFrame([(1, "Whisk", True), (2, "Oven", False)], "id long, name string, active boolean")
    recipe_tools = spark.createDataFrame([], "id long, recipe_id long, tool_id long, notes string")
    feed = spark.createDataFrame([
        ("Old cake", "", "", 1, 0, 0, Decimal("1"), [("Flour", Decimal("1"), "kg")], ["Whisk"]),
        ("Bare bun", "", "", 1, 0, 0, Decimal("1"), [("Flour", Decimal("2"), "kg"), ("Yeast", Decimal("1"), "g")], []),
        ("New tart", "Tarts", "", 4, 10, 20, Decimal("9.5"), [("Egg", Decimal("3"), None)], ["Whisk", "Oven"]),
    ], catalog.FEED_SCHEMA)
    out = catalog.load_nested_recipes(t, feed, tools, recipe_tools)
    summary = {r.name: (r.recipe_id, r.action, r.lines_added, r.tools_added, r.names_skipped)
               for r in out["summary"].collect()}
    assert summary == {"Old cake": (1, "repaired", 0, 1, 0), "Bare bun": (2, "repaired", 1, 0, 1),
                       "New tart": (3, "inserted", 1, 1, 1)}
    lines = sorted((r.id, r.recipe_id, r.ingredient_id) for r in out["recipe_ingredients"].collect())
    assert lines == [(10, 1, 7), (11, 2, 3), (12, 3, 7)]
    assert sorted((r.kind, r.name) for r in out["skipped"].collect()) == [("ingredient", "Yeast"), ("tool", "Oven")]
    assert out["recipes"].count() == 3


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_the_recipe_feed_equals_a_loop(spark, request, folder):
    data = request.getfixturevalue(folder)
    t = load_tables(spark, data)
    recipes = {}
    for r in t.recipes.select("name", "id").collect():
        recipes[r.name] = min(r.id, recipes.get(r.name, r.id))
    with_lines = {r.recipe_id for r in t.recipe_ingredients.select("recipe_id").collect()}
    with_tools = {r.recipe_id for r in read_records(spark, data, "shop_lists", "recipe_tools").select("recipe_id").collect()}
    foods = {r.name for r in t.ingredients.select("name").collect()}
    tools = {r.name for r in read_records(spark, data, "shop_lists", "tools").filter("active").select("name").collect()}
    expected = {}
    for r in sorted(read_records(spark, data, "inbox", "recipe_feed").collect(), key=lambda r: r.id):
        if r.name is None or r.name in expected:
            continue
        old = recipes.get(r.name)
        lines = [i.name for i in r.ingredients or []] if old is None or old not in with_lines else []
        links = list(r.tools or []) if old is None or old not in with_tools else []
        found = sum(n in foods for n in lines), len(set(links) & tools)
        expected[r.name] = ("inserted" if old is None else "repaired" if any(found) else "unchanged", *found,
                            sum(n not in foods for n in lines) + sum(n not in tools for n in links))
    got = {r.name: (r.action, r.lines_added, r.tools_added, r.names_skipped)
           for r in production.load_nested_recipes(spark, data).collect()}
    assert got == expected and got
