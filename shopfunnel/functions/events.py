"""Event-level Column helpers: parameters, session key, order facts, channel, measures, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_PARAM = "ga_session_id"
UNASSIGNED = "Unassigned"

# Money is summed exactly as decimals and rounded once per group. Inputs carry cents; six
# decimal places leave room for any sub-cent input without touching the rounding to cents.
MONEY = T.DecimalType(18, 6)


def first_param(key: str, params: str = "event_params") -> Column:
    """The first ``event_params`` entry whose key equals ``key``, or null.

    An array ``filter`` keeps the lookup inside the row (no correlated subquery, no shuffle),
    and ``get`` returns null instead of failing when the key is absent. Duplicate keys are
    allowed: the first occurrence wins.
    """
    return F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)


def session_number() -> Column:
    """int_value of the first ga_session_id parameter (null if absent or not an integer)."""
    return first_param(SESSION_PARAM)["value"]["int_value"]


def session_key() -> Column:
    """user_pseudo_id + '-' + session number; null if either part is null (``concat`` semantics)."""
    return F.concat(F.col("user_pseudo_id"), F.lit("-"), session_number().cast("string"))


def channel() -> Column:
    """Last-click default channel group; null (including a null enclosing struct) as 'Unassigned'."""
    return F.coalesce(
        F.col("session_traffic_source_last_click.cross_channel_campaign.default_channel_group"),
        F.lit(UNASSIGNED),
    )


def transaction_id() -> Column:
    return F.col("ecommerce.transaction_id")


def order_revenue() -> Column:
    """Order-level purchase revenue, null as 0."""
    return F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))


def units(c: Column | str = "quantity") -> Column:
    """Item quantity with null counted as one unit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(1).cast("bigint"))


def line_revenue(c: Column | str = "item_revenue") -> Column:
    """Item revenue with null as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0.0))


def to_money(c: Column | str) -> Column:
    """Exact decimal form of a double amount, for summing without rounding drift."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum, rounded half away from zero to 2 decimals, as a double; empty gives 0."""
    return F.coalesce(F.round(F.sum(to_money(c)), 2).cast("double"), F.lit(0.0))


def round_money(c: Column | str) -> Column:
    """Rounds an amount half away from zero to 2 decimals, via decimals."""
    return F.round(to_money(c), 2).cast("double")
