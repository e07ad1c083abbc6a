"""Device type and application role rules for logged activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Explicit sources that name the device directly (compared exactly, case matters).
DEVICE_SOURCES = ("qr", "mobile", "kiosk")
# User-agent words (lower case) that mark a phone, then a tablet.
MOBILE_AGENT_WORDS = ("mobile", "android", "iphone")
TABLET_AGENT_WORDS = ("tablet", "ipad")

# Job title (lower-cased, untrimmed) to application role.
MANAGER_TITLES = ("manager", "owner")
CASHIER_TITLES = ("cashier",)
KITCHEN_TITLES = ("baker", "decorator", "driver", "part-time")


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def device_type(source: str | Column = "source", user_agent: str | Column = "user_agent") -> Column:
    """``source`` wins when it names a device; else the user agent decides; else desktop."""
    src = F.col(source) if isinstance(source, str) else source
    ua = F.lower(F.coalesce(F.col(user_agent) if isinstance(user_agent, str) else user_agent,
                            F.lit("")))
    return (F.when(src.isin(*DEVICE_SOURCES), src)
            .when(_any_word(ua, MOBILE_AGENT_WORDS), F.lit("mobile"))
            .when(_any_word(ua, TABLET_AGENT_WORDS), F.lit("tablet"))
            .otherwise(F.lit("desktop")))


def app_role(title: str | Column = "role") -> Column:
    """Application role from a free-text job title (a missing title is plain staff)."""
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    return (F.when(t.isin(*MANAGER_TITLES), F.lit("manager"))
            .when(t.isin(*CASHIER_TITLES), F.lit("cashier"))
            .when(t.isin(*KITCHEN_TITLES), F.lit("kitchen"))
            .otherwise(F.lit("staff")))
