"""Explicit schemas of the domain tables. Nothing is ever inferred.

Money is ``decimal(18,2)``, quantities ``decimal(18,4)``, unit costs ``decimal(12,4)``, instants are
UTC timestamps and ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)
COST = T.DecimalType(12, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS, DBL = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                          T.DateType(), T.TimestampType(), T.DoubleType())

SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(("id", L), ("name", S), ("contact", S), ("email", S), ("phone", S),
                         ("address", S), ("notes", S), ("active", B), ("created", TS)),
    "ingredients": _schema(("id", L), ("name", S), ("unit", S), ("quantity", QTY),
                           ("reorder_level", QTY), ("cost_per_unit", COST), ("supplier_id", L),
                           ("location", S), ("notes", S), ("created", TS)),
    "recipes": _schema(("id", L), ("name", S), ("category", S), ("description", S),
                       ("servings", I), ("prep_mins", I), ("bake_mins", I), ("base_price", MONEY),
                       ("active", B), ("image_url", S), ("created", TS)),
    "recipe_ingredients": _schema(("id", L), ("recipe_id", L), ("ingredient_id", L),
                                  ("quantity", QTY), ("unit", S)),
    "employees": _schema(("id", L), ("name", S), ("email", S), ("phone", S), ("role", S),
                         ("hourly_rate", MONEY), ("active", B), ("notes", S), ("created", TS)),
    "customers": _schema(("id", L), ("name", S), ("email", S), ("phone", S), ("address", S),
                         ("birthday", D), ("notes", S), ("processor_ref", S), ("created", TS)),
    "loyalty_members": _schema(("id", L), ("customer_id", L), ("joined_at", TS), ("points", I),
                               ("tier", S), ("source", S)),
    "bake_orders": _schema(("id", L), ("order_number", S), ("customer_id", L),
                           ("customer_name", S), ("customer_email", S), ("customer_phone", S),
                           ("type", S), ("status", S), ("pickup_date", D), ("pickup_time", S),
                           ("special_notes", S), ("discount", MONEY), ("created", TS),
                           ("reminder_sent", B)),
    "order_items": _schema(("id", L), ("order_id", L), ("recipe_id", L), ("name", S),
                           ("description", S), ("quantity", I), ("unit_price", MONEY),
                           ("customizations", S)),
    "receipts": _schema(("id", L), ("order_id", L), ("amount", MONEY), ("method", S),
                        ("payment_ref", S), ("notes", S), ("created", TS)),
    "timesheets": _schema(("id", L), ("employee_id", L), ("clock_in", TS), ("clock_out", TS),
                          ("break_mins", I), ("notes", S), ("approved", B), ("latitude", DBL),
                          ("longitude", DBL), ("accuracy", DBL), ("source", S), ("created", TS)),
    "activity_logs": _schema(("id", L), ("action_type", S), ("user_id", L), ("employee_id", L),
                             ("ip_address", S), ("user_agent", S), ("source", S),
                             ("latitude", DBL), ("longitude", DBL), ("location_accuracy", DBL),
                             ("details", S), ("created_at", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns that must never be NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "suppliers": ("id", "name"),
    "ingredients": ("id", "name"),
    "recipes": ("id", "name"),
    "recipe_ingredients": ("id", "ingredient_id", "quantity", "recipe_id"),
    "employees": ("id", "name"),
    "customers": ("id", "name"),
    "loyalty_members": ("customer_id", "id"),
    "bake_orders": ("customer_name", "id", "order_number"),
    "order_items": ("id", "name", "order_id", "unit_price"),
    "receipts": ("amount", "id", "order_id"),
    "timesheets": ("clock_in", "employee_id", "id"),
    "activity_logs": ("action_type", "id"),
}

# Foreign keys: (table, column) -> parent table.
FOREIGN_KEYS: dict[tuple[str, str], str] = {
    ("ingredients", "supplier_id"): "suppliers",
    ("recipe_ingredients", "recipe_id"): "recipes",
    ("recipe_ingredients", "ingredient_id"): "ingredients",
    ("loyalty_members", "customer_id"): "customers",
    ("bake_orders", "customer_id"): "customers",
    ("order_items", "order_id"): "bake_orders",
    ("order_items", "recipe_id"): "recipes",
    ("receipts", "order_id"): "bake_orders",
    ("timesheets", "employee_id"): "employees",
    ("activity_logs", "employee_id"): "employees",
}

# Order statuses the business uses.
ORDER_STATUSES = ("pending", "confirmed", "in_production", "ready", "delivered", "cancelled")
# Statuses that end an order's life; every other known status is "open".
CLOSED_STATUSES = ("delivered", "cancelled")
# Statuses in which the kitchen still has work to do.
ACTIVE_STATUSES = ("pending", "confirmed", "in_production")

# Credential-like columns that exports must never carry. The domain tables hold none today; the
# list guards exports of wider extracts.
CREDENTIAL_COLUMNS = frozenset({"password", "password_hash", "pin", "pin_hash", "api_token"})

# Tables the business keeps that do not come with every extract. Jobs that use them take them
# as DataFrame arguments; ``empty`` below gives a typed empty one.
AUX_SCHEMAS: dict[str, T.StructType] = {
    "expenses": _schema(("id", L), ("category", S), ("description", S), ("amount", MONEY),
                        ("supplier_id", L), ("receipt_url", S), ("date", D), ("created", TS)),
    "specials": _schema(("id", L), ("title", S), ("description", S), ("discount", S),
                        ("valid_from", D), ("valid_until", D), ("active", B), ("created", TS)),
    "campaigns": _schema(("id", L), ("name", S), ("audience", S), ("subject", S), ("message", S),
                         ("status", S), ("sent_count", L), ("created", TS), ("sent_at", TS)),
    "tools": _schema(("id", L), ("name", S), ("category", S), ("quantity", QTY), ("unit", S),
                     ("location", S), ("notes", S), ("active", B), ("created", TS)),
    "recipe_tools": _schema(("id", L), ("recipe_id", L), ("tool_id", L), ("notes", S)),
    "purchase_orders": _schema(("id", L), ("supplier_id", L), ("status", S), ("total", MONEY),
                               ("notes", S), ("ordered_date", D), ("received_date", D),
                               ("created", TS)),
    "po_items": _schema(("id", L), ("po_id", L), ("ingredient_id", L), ("quantity", QTY),
                        ("unit_cost", COST)),
}

# Expense categories offered when an expense is logged.
EXPENSE_CATEGORIES = ("Supplies", "Ingredients", "Equipment", "Packaging", "Marketing",
                      "Utilities", "Rent", "Labor", "Insurance", "Other")
