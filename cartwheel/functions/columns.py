"""Column expressions shared by the tables, measures and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Money is summed exactly: prices carry whole cents, so sums run
over ``decimal(18,2)`` and only the final value becomes a double; rounding
of means and rates is done in integer arithmetic, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Exact sum of a money column as a double; NULL when nothing is summed."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def cents(c) -> Column:
    """A money value as whole cents (long)."""
    return (_col(c).cast(MONEY) * 100).cast("long")


def floor_div(num, den) -> Column:
    """Exact integer floor division of longs (``den`` > 0)."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return ((num - F.pmod(num, den)) / den).cast("long")


def round_div(num, den) -> Column:
    """``num / den`` for integers rounded to a whole number, half away from zero.

    NULL when ``den`` is 0 or NULL.  Used for means and rates that must be
    rounded exactly: e.g. ``round_div(cents_sum, n) / 100`` is a mean in
    money rounded to two places.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    mag = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def ratio(num, den) -> Column:
    """Float ``num / den``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))


def rate(num, den, places: int = 5) -> Column:
    """Rounded ratio, NULL on a zero denominator."""
    return F.round(ratio(num, den), places)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def null_as(c, sentinel: str = "_null_") -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(sentinel))


def utc_date(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(c)), F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(later, earlier) -> Column:
    """Elapsed whole seconds from ``earlier`` to ``later`` (timestamps)."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000).cast("long")


# ---------------------------------------------------------------------------
# Labels.  In every classification the first matching rule wins.

def activity_status(purchase_count, days_since_purchase, days_since_activity,
                    churn_days: int = 60, at_risk_days: int = 45,
                    declining_days: int = 30) -> Column:
    """prospect / churned / at_risk / declining / active."""
    pc, dp, da = _col(purchase_count), _col(days_since_purchase), _col(days_since_activity)
    return (F.when(F.coalesce(pc, F.lit(0)) == 0, "prospect")
             .when((dp > churn_days) & (da > churn_days), "churned")
             .when(dp > at_risk_days, "at_risk")
             .when(dp > declining_days, "declining")
             .otherwise("active"))


def user_quality_flag(session_count, event_count, ratio_limit: int = 200) -> Column:
    """missing_sessions / anomalous_session_ratio / NULL."""
    sc, ec = _col(session_count), _col(event_count)
    return (F.when(sc == 0, "missing_sessions")
             .when(ec > sc * ratio_limit, "anomalous_session_ratio"))


#: The nine RFM segment labels, in the order their rules are evaluated.
RFM_SEGMENTS = [
    "Champions", "At Risk", "Loyal Customers", "Potential Loyalists",
    "Recent Customers", "Promising", "About To Sleep", "Lost", "Needs Attention",
]


def rfm_segment(r, f, m) -> Column:
    """One of the nine segment labels from the three 1-5 scores."""
    r, f, m = _col(r), _col(f), _col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
             .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk")
             .when((r >= 4) & (f >= 3), "Loyal Customers")
             .when((r >= 3) & (f >= 3), "Potential Loyalists")
             .when(r >= 4, "Recent Customers")
             .when(r == 3, "Promising")
             .when((r <= 2) & (f >= 3), "About To Sleep")
             .when(m <= 2, "Lost")
             .otherwise("Needs Attention"))


def lifecycle_stage(purchase_count) -> Column:
    pc = _col(purchase_count)
    return (F.when(pc == 0, "Prospect")
             .when(pc == 1, "First-Time Buyer")
             .when(pc.between(2, 5), "Repeat Customer")
             .when(pc.isNotNull(), "Loyal Customer"))


def order_value_bin(avg_order_value) -> Column:
    v = _col(avg_order_value)
    return (F.when(v < 50, "$0-50").when(v < 100, "$50-100").when(v < 200, "$100-200")
             .when(v < 400, "$200-400").when(v.isNotNull(), "$400+"))


def revenue_bin(total_revenue) -> Column:
    v = _col(total_revenue)
    return (F.when(v < 100, "$0-100").when(v < 250, "$100-250").when(v < 500, "$250-500")
             .when(v < 1000, "$500-1000").when(v < 2500, "$1000-2500")
             .when(v.isNotNull(), "$2500+"))


def quality_tier(session_length, event_count) -> Column:
    sl, ec = _col(session_length), _col(event_count)
    return (F.when((sl < 150) | (ec < 3), "Low")
             .when((sl <= 600) & (ec <= 10), "Medium")
             .otherwise("High"))


def length_bucket(session_length) -> Column:
    sl = _col(session_length)
    return (F.when(sl <= 60, "Very Short (0-60s)")
             .when(sl <= 300, "Short (61-300s)")
             .when(sl <= 600, "Medium (301-600s)")
             .otherwise("Long (600+s)"))


def purchase_history_label(prior_purchases) -> Column:
    p = _col(prior_purchases)
    return (F.when(p == 0, "Non-customers")
             .when(p.between(1, 5), "Repeat")
             .otherwise("Loyal"))


def funnel_stage(purchases, carts, views) -> Column:
    return (F.when(_col(purchases) > 0, "purchase")
             .when(_col(carts) > 0, "cart")
             .when(_col(views) > 0, "view")
             .otherwise("no_activity"))


def max_text_per_key(df, key: str, col: str, name: str | None = None):
    """Per ``key``, the greatest non-NULL ``col`` compared as text (NULL if none).

    Distinct (key, value) pairs are found first by a hash aggregation, so the
    text comparison -- which Spark can only aggregate by sorting -- runs over
    the pairs, never over every row.
    """
    pairs = df.select(key, col).distinct()
    return pairs.groupBy(key).agg(F.max(col).alias(name or col))
