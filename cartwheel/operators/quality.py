"""Data-quality checks.

Single checks (``check_*``) return the offending rows; no rows means a pass.
Suites return one row per declared test -- ``check_name``, ``failing_rows``,
``passed`` -- and compute all row-level counts of a table in one
aggregation pass, plus one grouped pass per uniqueness test and one anti
join per reference test.

``ObservedRows`` counts the row-level tests while a table is written, so a
job that stores a table needn't read it again for them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from cartwheel.functions.columns import count_if

RESULT_COLUMNS = ["check_name", "failing_rows", "passed"]


# ---------------------------------------------------------------------------
# Single checks: the offending rows

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL value occurs more than once."""
    dupes = (df.where(F.col(col).isNotNull()).groupBy(col).count()
               .where(F.col("count") > 1).select(col))
    return df.join(dupes, col, "left_semi")


def check_accepted_values(df: DataFrame, col: str, values, where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col) < 0)


def check_references(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.where(~predicate)


def check_freshness(df: DataFrame, col: str, now, hours: float = 24) -> DataFrame:
    """One row: the latest ``col``, its age in hours at ``now``, and pass/warn.

    ``now`` is an argument; the wall clock is never read.
    """
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace(" UTC", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    latest = df.agg(F.max(col).alias("latest_event_time"))
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("latest_event_time")) / 3.6e9
    return latest.select(
        "latest_event_time", age.alias("age_hours"),
        F.when(age > hours, "warn").otherwise("pass").alias("status"))


# ---------------------------------------------------------------------------
# Suites

def _row_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Count rows failing each (name, failing-row condition) in one pass."""
    if not checks:
        return None
    counts = df.agg(*[count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, failing_rows)")


def _unique_rows(df: DataFrame, col: str, name: str) -> DataFrame:
    dupes = (df.where(F.col(col).isNotNull()).groupBy(col).count()
               .where(F.col("count") > 1))
    return dupes.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failing_rows")) \
                .select(F.lit(name).alias("check_name"), "failing_rows")


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_rows")) \
             .select(F.lit(name).alias("check_name"), "failing_rows")


def _finish(parts: list[DataFrame]) -> DataFrame:
    out = reduce(DataFrame.unionByName, [p for p in parts if p is not None])
    return out.select("check_name", F.col("failing_rows").cast("long").alias("failing_rows"),
                      (F.col("failing_rows") == 0).alias("passed"))


class ObservedRows:
    """Counts the rows that fail each (name, failing-row condition) while they are written.

    Pass ``watch`` to a writer of ``cartwheel.sources.tables``, which applies it
    behind its last shuffle: there each row is counted once, even if lost
    executors make Spark repeat earlier stages.  ``results`` are those of the
    suites and are known once the write is over.
    """

    def __init__(self, checks: list[tuple[str, Column]]):
        self._checks = checks
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, *[count_if(cond).alias(name) for name, cond in self._checks])

    def results(self) -> list[Row]:
        counts = self._seen.get
        return [Row(check_name=name, failing_rows=counts[name], passed=counts[name] == 0) for name, _ in self._checks]


def unique_check(df: DataFrame, col: str) -> DataFrame:
    """The suite row of one uniqueness test; only ``col`` is read."""
    return _finish([_unique_rows(df, col, f"unique_{col}")])


def not_null_checks(cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"not_null_{c}", F.col(c).isNull()) for c in cols]


def accepted_values_check(col: str, values) -> tuple[str, Column]:
    return (f"accepted_values_{col}", F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def non_negative_check(col: str) -> tuple[str, Column]:
    return (f"non_negative_{col}", F.coalesce(F.col(col) < 0, F.lit(False)))


EVENT_TYPES = ["view", "cart", "purchase"]
FUNNEL_STAGES = ["purchase", "cart", "view", "no_activity"]
ACTIVITY_STATUSES = ["active", "declining", "at_risk", "churned", "prospect"]
QUALITY_FLAGS = ["missing_sessions", "anomalous_session_ratio"]


def raw_event_checks(raw: DataFrame) -> DataFrame:
    """Declared tests of the raw source: six not-null tests and event types."""
    checks = not_null_checks(["event_time", "event_type", "user_id", "product_id", "price",
                              "category_id"])
    checks.append(accepted_values_check("event_type", EVENT_TYPES))
    return _finish([_row_checks(raw, checks)])


def event_fact_rules() -> list[tuple[str, Column]]:
    """Row-level tests of the event facts."""
    checks = not_null_checks(["event_time", "event_date", "event_type", "user_id",
                              "user_session", "is_purchase", "is_cart_add", "is_view",
                              "event_id"])
    return [*checks, non_negative_check("revenue")]


def event_fact_checks(facts: DataFrame) -> DataFrame:
    """Declared tests of the event facts (eleven)."""
    return _finish([_row_checks(facts, event_fact_rules()), _unique_rows(facts, "event_id", "unique_event_id")])


def session_checks(sess: DataFrame, profiles: DataFrame) -> DataFrame:
    """Declared tests of the sessions (twelve), including known users."""
    checks = not_null_checks(["session_id", "session_start_time", "user_id", "session_end_time",
                              "event_count", "unique_product_count"])
    checks += [accepted_values_check("funnel_stage", FUNNEL_STAGES),
               non_negative_check("total_revenue"), non_negative_check("session_length"),
               ("expression_end_after_start",
                F.coalesce(F.col("session_end_time") < F.col("session_start_time"), F.lit(False)))]
    orphans = _count_rows(check_references(sess.select("user_id"), "user_id", profiles, "user_id"),
                          "relationships_user_id")
    return _finish([_row_checks(sess, checks), _unique_rows(sess, "session_id", "unique_session_id"),
                    orphans])


def user_profile_rules() -> list[tuple[str, Column]]:
    """Row-level tests of the user profiles."""
    checks = not_null_checks(["user_id", "first_event_time", "first_event_date",
                              "last_event_time", "last_event_date", "session_count",
                              "event_count", "has_purchase_history"])
    checks += [accepted_values_check("activity_status", ACTIVITY_STATUSES),
               accepted_values_check("data_quality_flag", QUALITY_FLAGS),
               non_negative_check("total_revenue"), non_negative_check("avg_order_value"),
               non_negative_check("customer_ltv")]
    return checks


def user_profile_checks(profiles: DataFrame) -> DataFrame:
    """Declared tests of the user profiles (fourteen)."""
    return _finish([_row_checks(profiles, user_profile_rules()),
                    _unique_rows(profiles, "user_id", "unique_user_id")])


def rfm_checks(scores: DataFrame) -> DataFrame:
    checks = not_null_checks(["user_id", "recency_score", "frequency_score", "monetary_score",
                              "rfm_score", "rfm_segment"])
    return _finish([_row_checks(scores, checks), _unique_rows(scores, "user_id", "unique_user_id")])


def product_checks(products: DataFrame) -> DataFrame:
    return _finish([_row_checks(products, not_null_checks(["product_id"])),
                    _unique_rows(products, "product_id", "unique_product_id")])


def category_checks(categories: DataFrame) -> DataFrame:
    return _finish([_row_checks(categories, not_null_checks(["raw_category_id"])),
                    _unique_rows(categories, "raw_category_id", "unique_raw_category_id")])


def churn_checks(churn: DataFrame) -> DataFrame:
    return _finish([_row_checks(churn, not_null_checks(
        ["metric_level", "time_period", "total_customers", "churned_customers", "churn_rate",
         "cohort_start", "cohort_end"]))])


def stage_event_checks(clean: DataFrame) -> DataFrame:
    checks = not_null_checks(["event_time", "event_type", "product_id", "category_id", "price",
                              "user_id", "user_session", "event_date"])
    checks.append(accepted_values_check("event_type", EVENT_TYPES))
    return _finish([_row_checks(clean, checks)])


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared tests over the built tables, one row per (table, test).

    ``tables`` maps names (raw_events, clean_events, event_facts, sessions,
    user_profiles, rfm_segments, product_dimension, category_dimension,
    cohort_churn) to DataFrames; missing tables are skipped.
    """
    suites = {
        "raw_events": lambda t: raw_event_checks(t["raw_events"]),
        "clean_events": lambda t: stage_event_checks(t["clean_events"]),
        "event_facts": lambda t: event_fact_checks(t["event_facts"]),
        "sessions": lambda t: session_checks(t["sessions"], t["user_profiles"]),
        "user_profiles": lambda t: user_profile_checks(t["user_profiles"]),
        "rfm_segments": lambda t: rfm_checks(t["rfm_segments"]),
        "product_dimension": lambda t: product_checks(t["product_dimension"]),
        "category_dimension": lambda t: category_checks(t["category_dimension"]),
        "cohort_churn": lambda t: churn_checks(t["cohort_churn"]),
    }
    parts = []
    for name, suite in suites.items():
        if name in tables and (name != "sessions" or "user_profiles" in tables):
            parts.append(suite(tables).select(F.lit(name).alias("table_name"), *RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)
