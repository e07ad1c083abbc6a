"""Column expressions reused across the business areas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofbox.sources.schemas import ACTIVE_STATUSES, CLOSED_STATUSES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the text is present: neither NULL nor empty after trimming white space."""
    return F.coalesce(F.length(F.trim(col(c))) > 0, F.lit(False))


def clean_email(c: str | Column) -> Column:
    """Email trimmed and lower-cased; NULL when missing."""
    return F.when(has_text(c), F.lower(F.trim(col(c))))


def qty1(c: str | Column = "quantity") -> Column:
    """Line quantity for production: NULL or 0 reads as 1."""
    q = col(c)
    return F.when(q.isNull() | (q == 0), F.lit(1)).otherwise(q).cast("int")


def money(c: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half-up to ``scale`` places and fix the output type (Spark rounds decimals HALF_UP)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def zero_if_null(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    return F.coalesce(col(c), F.lit(0).cast(dtype))


def is_open(status: str | Column = "status") -> Column:
    """Open order: a known status that is neither delivered nor cancelled."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*CLOSED_STATUSES)


def is_active(status: str | Column = "status") -> Column:
    """Active order: the kitchen still has work (pending, confirmed or in production)."""
    return col(status).isin(*ACTIVE_STATUSES)


def stock_state_strict(stock: Column, needed: Column) -> Column:
    """Kitchen check of one need against stock: OUT if none, LOW if short, else OK."""
    return (F.when(stock <= 0, F.lit("OUT"))
            .when(stock < needed, F.lit("LOW"))
            .otherwise(F.lit("OK")))


def stock_state_level(stock: Column, reorder_level: Column) -> Column:
    """Inventory state: OUT at or below zero, LOW at or below the reorder level, else OK.

    A NULL reorder level never gives LOW.
    """
    return (F.when(stock <= 0, F.lit("OUT"))
            .when(F.coalesce(stock <= reorder_level, F.lit(False)), F.lit("LOW"))
            .otherwise(F.lit("OK")))


def norm_unit(c: str | Column) -> Column:
    """Unit for comparison: trimmed, lower-cased, NULL as ''."""
    return F.lower(F.trim(F.coalesce(col(c), F.lit(""))))


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive plain substring test (Unicode lower-casing, no wildcards).

    NULL text never matches.
    """
    return F.coalesce(F.instr(F.lower(col(c)), term.lower()) > 0, F.lit(False))


def strip_ws(c: str | Column) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_email(c: str | Column) -> Column:
    """Email with surrounding white space removed and lower-cased; NULL when nothing is left."""
    e = F.lower(strip_ws(c))
    return F.when(F.length(e) > 0, e)
