"""Reports: funnel, conversion, customer, segment, category and daily views.

Each report is one grouped aggregation over a base or wide table.  Shares
of a total divide by a window sum over the already aggregated groups (a
handful of rows), never by a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import MONEY, cents, count_if, money_sum, ratio
from cartwheel.operators.measures import measures_once_per_key, money_avg, session_measures
from cartwheel.operators.sessions import split_session_ids
from cartwheel.operators.topics import NO_RFM_SCORE

def _all():
    # The whole (already aggregated, small) result as one window.
    return Window.partitionBy()


def _share(col: str) -> F.Column:
    return ratio(F.col(col), F.sum(col).over(_all()))


def funnel_summary(sessions: DataFrame) -> DataFrame:
    """One row: sessions, conversion, revenue per session, drop-off and abandonment."""
    a = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("purchase_count") > 0).alias("_conv"),
        money_sum("total_revenue").alias("_rev"),
        F.sum("reached_view").alias("_v"), F.sum("reached_cart").alias("_c"),
        F.sum("reached_purchase").alias("_p"))
    return a.select(
        F.col("sessions").cast("long"),
        ratio("_conv", "sessions").alias("conversion_rate"),
        ratio("_rev", "sessions").alias("revenue_per_session"),
        (F.lit(1.0) - ratio("_c", "_v")).alias("drop_off_before_cart"),
        (F.lit(1.0) - ratio("_p", "_c")).alias("cart_abandonment"))


def funnel_steps(sessions: DataFrame) -> DataFrame:
    """Three rows (view, cart, purchase): sessions reaching the step and their share."""
    a = sessions.agg(F.count(F.lit(1)).alias("n"), F.sum("reached_view").alias("v"),
                     F.sum("reached_cart").alias("c"), F.sum("reached_purchase").alias("p"))
    steps = a.selectExpr("n", "stack(3, 'view', 1L, v, 'cart', 2L, c, 'purchase', 3L, p) "
                              "AS (step, step_order, sessions)")
    return steps.select("step", F.col("step_order").cast("long"),
                        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
                        ratio(F.coalesce(F.col("sessions"), F.lit(0)), "n").alias("share_of_sessions"))


def _conversion(df: DataFrame, by: str, extra=()) -> DataFrame:
    return df.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        count_if(F.col("purchase_count") > 0).alias("_conv"), *extra)


def _step_rates(df: DataFrame, by: str) -> DataFrame:
    return _conversion(df, by, [F.sum("reached_view").alias("_v"),
                                F.sum("reached_cart").alias("_c"),
                                F.sum("reached_purchase").alias("_p")])


def conversion_by_quality(labelled_sessions: DataFrame) -> DataFrame:
    """Share, conversion and step rates per session quality tier."""
    a = _step_rates(labelled_sessions, "quality_tier")
    return a.select("quality_tier", "sessions", _share("sessions").alias("session_share"),
                    ratio("_conv", "sessions").alias("conversion_rate"),
                    ratio("_c", "_v").alias("view_to_cart_rate"),
                    ratio("_p", "_c").alias("cart_to_purchase_rate"))


def conversion_by_purchase_history(history_sessions: DataFrame) -> DataFrame:
    """Conversion, revenue per session and users per purchase-history group."""
    a = _conversion(history_sessions, "purchase_history_group",
                    [money_sum("total_revenue").alias("_rev"),
                     F.count_distinct("user_id").cast("long").alias("users")])
    return a.select("purchase_history_group", "sessions",
                    ratio("_conv", "sessions").alias("conversion_rate"),
                    ratio("_rev", "sessions").alias("revenue_per_session"), "users")


def customer_summary(profiles: DataFrame) -> DataFrame:
    """One row: users, non-customers, purchaser rate, mean LTV, inactivity churn."""
    a = profiles.agg(F.count(F.lit(1)).cast("long").alias("users"),
                     count_if(F.col("purchase_count") == 0).alias("non_customers"),
                     count_if(F.col("purchase_count") > 0).alias("_buyers"),
                     money_avg("customer_ltv").alias("avg_ltv"),
                     count_if(F.col("is_churned") == 1).alias("_churned"))
    return a.select("users", "non_customers", ratio("_buyers", "users").alias("purchaser_rate"),
                    "avg_ltv", ratio("_churned", "users").alias("churn_rate"))


def segment_value(customers: DataFrame) -> DataFrame:
    """Customers and revenue per RFM segment with their shares of all purchasers."""
    scored = customers.where(F.col("rfm_segment_inclusive") != NO_RFM_SCORE)
    a = scored.groupBy("rfm_segment_inclusive").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_sum("total_revenue").alias("revenue"))
    return a.select("rfm_segment_inclusive", "customers", "revenue",
                    _share("customers").alias("customer_share"),
                    ratio(F.col("revenue"),
                          F.sum(F.col("revenue").cast("decimal(30,2)")).over(_all())
                          .cast("double")).alias("revenue_share"))


def segment_churn_risk(customers: DataFrame) -> DataFrame:
    """Inactivity churn, mean sessions and revenue per inclusive segment."""
    a = customers.groupBy("rfm_segment_inclusive").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        count_if(F.col("is_churned") == 1).alias("_churned"),
        F.avg("session_count").alias("avg_session_count"),
        money_sum("total_revenue").alias("sum_revenue"))
    return a.select("rfm_segment_inclusive", "users", ratio("_churned", "users").alias("churn_rate"),
                    "avg_session_count", "sum_revenue")


def segment_order_value(customers: DataFrame) -> DataFrame:
    """Mean order value and churn rate per inclusive segment."""
    a = customers.groupBy("rfm_segment_inclusive").agg(
        money_avg("avg_order_value").alias("avg_aov"),
        F.count(F.lit(1)).alias("_users"),
        count_if(F.col("is_churned") == 1).alias("_churned"))
    return a.select("rfm_segment_inclusive", "avg_aov", ratio("_churned", "_users").alias("churn_rate"))


def ltv_distribution(customers: DataFrame) -> DataFrame:
    """Users and revenue per lifetime-revenue bin, with each bin's user share."""
    a = customers.groupBy("revenue_bin").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        money_sum("total_revenue").alias("sum_revenue"))
    return a.select("revenue_bin", "users", "sum_revenue", _share("users").alias("user_share"))


def churn_by_lifecycle(customers: DataFrame) -> DataFrame:
    """Users, inactivity churn, purchasers and revenue per lifecycle stage."""
    a = customers.groupBy("lifecycle_stage").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        count_if(F.col("is_churned") == 1).alias("churned_user_count"),
        count_if(F.col("purchase_count") > 0).alias("purchaser_count"),
        money_sum("total_revenue").alias("sum_revenue"))
    return a.select("lifecycle_stage", "users", "churned_user_count",
                    ratio("churned_user_count", "users").alias("churn_rate"), "purchaser_count",
                    ratio("purchaser_count", "users").alias("purchaser_rate"), "sum_revenue")


def segment_column(label: str) -> str:
    return label.lower().replace(" ", "_")


#: Column order of the category-by-segment matrix.
SEGMENT_MATRIX_LABELS = ["Champions", "Loyal Customers", "Potential Loyalists",
                         "Recent Customers", "Promising", "Needs Attention", "About To Sleep",
                         "At Risk", "Lost", NO_RFM_SCORE]


def daily_kpis(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per day with events, users, raw sessions, revenue and session conversion.

    Events are summed per day, user and raw session first, so the distinct
    counts run over those few rows.
    """
    visits = facts.groupBy(F.col("event_date").alias("day"), "user_id", "user_session").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_purchase").alias("_bought"),
        F.sum(F.col("revenue").cast(MONEY)).alias("_revenue"))
    ev = visits.groupBy("day").agg(
        F.sum("_n").alias("events"),
        F.sum("_bought").alias("purchases"),
        F.sum("_revenue").cast("double").alias("revenue"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("user_session").alias("unique_raw_sessions"))
    se = sessions.groupBy(F.col("session_start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions_started"),
        count_if(F.col("purchase_count") > 0).alias("_conv"))
    both = ev.join(se, "day", "full")
    zero = F.lit(0)
    return both.select(
        "day",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("events", "purchases")],
        "revenue",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("unique_users", "unique_raw_sessions", "sessions_started")],
        ratio("_conv", "sessions_started").alias("conversion_rate"))


def session_split_stats(points: DataFrame) -> DataFrame:
    """How often raw session ids are split, and the longest raw session span.

    ``points`` are the split points of the facts: every raw session has the
    splits 0 to its last one, so the events themselves aren't needed.
    """
    raw = points.groupBy("user_session").agg((F.max("_t") - F.min("_t")).alias("_span"),
                                             F.max("split_ordinal").alias("_last"))
    parts = split_session_ids(raw.withColumn("split_ordinal", F.explode(F.sequence(F.lit(0).cast("long"), "_last"))))
    first = F.col("split_ordinal") == 0
    built = parts.groupBy("session_id").agg(
        F.max("split_ordinal").alias("_ordinal"), count_if(first).alias("_raw"),
        count_if(first & (F.col("_last") > 0)).alias("_split"), F.max("_span").alias("_span"))
    out = built.agg(F.coalesce(F.sum("_raw"), F.lit(0)).alias("raw_sessions"),
                    F.coalesce(F.sum("_split"), F.lit(0)).alias("split_raw_sessions"),
                    F.count(F.lit(1)).alias("sessions"), count_if(F.col("_ordinal") > 0).alias("sessions_from_splits"),
                    F.max("_span").alias("_span"))
    return out.select("raw_sessions", "split_raw_sessions",
                      ratio("split_raw_sessions", "raw_sessions").alias("overlong_share"),
                      "sessions", "sessions_from_splits",
                      (F.col("_span") / 1_000_000).cast("long").alias("longest_raw_span_seconds"))


def shared_session_ids(facts: DataFrame) -> DataFrame:
    """Raw session ids used by more than one user, with the owning (greatest) user."""
    pairs = facts.groupBy("user_session", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_session = pairs.groupBy("user_session").agg(
        F.count("user_id").alias("users"), F.sum("_n").alias("events"), F.max("user_id").alias("owner_user_id"))
    return per_session.where(F.col("users") > 1)


def revenue_conservation(facts: DataFrame, sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Event counts and revenue totalled over facts, sessions and profiles."""
    f = facts.agg(F.count(F.lit(1)).cast("long").alias("fact_events"),
                  money_sum("revenue").alias("fact_revenue"))
    # One-row aggregates of the other tables enter as scalar subqueries.
    return f.select(
        "fact_events",
        sessions.agg(F.sum("event_count").cast("long")).scalar().alias("session_events"),
        profiles.agg(F.sum("event_count").cast("long")).scalar().alias("profile_events"),
        "fact_revenue",
        sessions.agg(money_sum("total_revenue")).scalar().alias("session_revenue"),
        profiles.agg(money_sum("total_revenue")).scalar().alias("profile_revenue"))


def rfm_averages_by_quality_tier(labelled_sessions: DataFrame, rfm: DataFrame) -> DataFrame:
    """Sessions, users and mean RFM scores of the users behind each quality tier.

    Users are reduced to one row per (tier, user) before joining the
    scores, so a user with many sessions weighs the same as one with one.
    """
    sessions_per_tier = labelled_sessions.groupBy("quality_tier").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"))
    users = (labelled_sessions.where(F.col("user_id").isNotNull())
                              .select("quality_tier", "user_id").distinct())
    scored = users.join(rfm.select("user_id", "recency_score", "frequency_score",
                                   "monetary_score", "rfm_score"), "user_id", "left")
    a = scored.groupBy("quality_tier").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.count("rfm_score").cast("long").alias("scored_users"),
        F.avg("recency_score").alias("avg_recency_score"),
        F.avg("frequency_score").alias("avg_frequency_score"),
        F.avg("monetary_score").alias("avg_monetary_score"),
        F.avg("rfm_score").alias("avg_rfm_score"))
    out = sessions_per_tier.join(a, "quality_tier", "left")
    return out.select("quality_tier", "sessions",
                      F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
                      F.coalesce(F.col("scored_users"), F.lit(0)).cast("long").alias("scored_users"),
                      "avg_recency_score", "avg_frequency_score", "avg_monetary_score",
                      "avg_rfm_score")


# ---------------------------------------------------------------------------
# The same event reports over per-(product, user) totals (see
# ``topics.product_user_wide``): identical results, with the joins done on
# pre-aggregated rows.

def _cents_to_money(c: str):
    return (F.sum(c) / 100.0)


def category_performance_totals(wide: DataFrame, category: str | None = None) -> DataFrame:
    df = wide if category is None else wide.where(F.col("product_category_lvl_1") == category)
    a = df.groupBy("product_category_lvl_1").agg(
        F.sum("events").cast("long").alias("events"),
        _cents_to_money("revenue_cents").alias("sum_revenue"),
        F.sum("purchases").cast("long").alias("purchase_count"))
    return a.select("product_category_lvl_1", "events", "sum_revenue", "purchase_count",
                    ratio("purchase_count", "events").alias("purchase_rate"))


def category_cart_gap_totals(wide: DataFrame) -> DataFrame:
    a = wide.groupBy("product_category_lvl_1").agg(
        F.sum("events").alias("_n"), F.sum("carts").alias("_c"), F.sum("purchases").alias("_p"))
    cart, buy = ratio("_c", "_n"), ratio("_p", "_n")
    return a.select("product_category_lvl_1", cart.alias("cart_add_rate"),
                    buy.alias("purchase_rate"), (cart - buy).alias("cart_gap"),
                    (F.lit(1.0) - ratio(buy, cart)).alias("abandoned_share"))


def category_browse_depth_sessions(session_wide: DataFrame) -> DataFrame:
    """Views per distinct raw session, from per-(product, session) view counts."""
    a = session_wide.groupBy("product_category_lvl_1").agg(
        F.sum("views").cast("long").alias("view_count"),
        F.count_distinct("user_session").cast("long").alias("unique_sessions"))
    return a.select("product_category_lvl_1", "view_count", "unique_sessions",
                    ratio("view_count", "unique_sessions").alias("views_per_session"))


def category_segment_revenue_totals(wide: DataFrame) -> DataFrame:
    cats = wide.select("product_category_lvl_1").distinct()
    pivot = (wide.where(F.col("rfm_segment_inclusive").isNotNull())
                 .groupBy("product_category_lvl_1")
                 .pivot("rfm_segment_inclusive", SEGMENT_MATRIX_LABELS)
                 .agg(_cents_to_money("revenue_cents")))
    out = cats.join(pivot, cats["product_category_lvl_1"].eqNullSafe(pivot["product_category_lvl_1"]),
                    "left").drop(pivot["product_category_lvl_1"])
    return out.select("product_category_lvl_1",
                      *[F.col(f"`{lab}`").alias(segment_column(lab)) for lab in SEGMENT_MATRIX_LABELS])


def top_sellers_totals(wide: DataFrame, by: str = "product_brand", k: int = 10) -> DataFrame:
    a = (wide.where(F.col(by).isNotNull())
             .groupBy(by).agg(
                 _cents_to_money("revenue_cents").alias("sum_revenue"),
                 F.sum("purchases").cast("long").alias("purchase_count"),
                 F.sum("events").cast("long").alias("events"),
                 F.count_distinct("user_id").cast("long").alias("unique_users"))
             .where(F.col("sum_revenue").isNotNull() & (F.col("sum_revenue") != 0)))
    top = a.orderBy(F.col("sum_revenue").desc(), F.col(by).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("sum_revenue").desc(), F.col(by).asc())).cast("long"))
    return ranked.select("rank", by, "sum_revenue", "purchase_count", "events", "unique_users",
                         ratio("purchase_count", "events").alias("purchase_rate"))


def event_measures_totals(wide: DataFrame, session_wide: DataFrame, by: str) -> DataFrame:
    """The thirteen event measures per ``by`` from per-(product, user) totals and
    per-(product, session) rows (for distinct raw sessions)."""
    a = wide.groupBy(by).agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("revenue_cents").alias("_rev"), F.sum("revenue_n").alias("_rev_n"),
        F.sum("price_cents").alias("_price"), F.sum("price_n").alias("_price_n"),
        F.sum("purchases").cast("long").alias("purchase_count"),
        F.sum("carts").cast("long").alias("cart_add_count"),
        F.sum("views").cast("long").alias("view_count"),
        F.count_distinct("user_id").cast("long").alias("unique_users"),
        F.count_distinct("product_id").cast("long").alias("unique_products"))
    s = session_wide.groupBy(by).agg(
        F.count_distinct("user_session").cast("long").alias("unique_sessions"))
    return event_measure_columns(a.join(s, a[by].eqNullSafe(s[by]), "left").drop(s[by]), [by])


def event_measure_columns(totals: DataFrame, keys: list[str]) -> DataFrame:
    """The thirteen event measures from summed counts and money in cents."""
    return totals.select(
        *keys, "events", (F.col("_rev") / 100.0).alias("sum_revenue"),
        ratio(F.col("_rev") / 100.0, "_rev_n").alias("avg_revenue_per_event"),
        ratio(F.col("_price") / 100.0, "_price_n").alias("avg_price"),
        "purchase_count", "cart_add_count", "view_count", "unique_users", "unique_products",
        F.coalesce(F.col("unique_sessions"), F.lit(0)).cast("long").alias("unique_sessions"),
        ratio("purchase_count", "events").alias("purchase_rate"),
        ratio("cart_add_count", "events").alias("cart_add_rate"),
        ratio("view_count", "unique_sessions").alias("avg_events_per_session"))


def conversion_by_segment_owners(owner_wide: DataFrame) -> DataFrame:
    """``conversion_by_segment`` from per-owner session totals."""
    a = owner_wide.groupBy("rfm_segment_inclusive").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("converting").alias("_conv"),
        F.count("user_id").cast("long").alias("users"))
    return a.select("rfm_segment_inclusive", "sessions",
                    ratio("_conv", "sessions").alias("conversion_rate"), "users")


def conversion_by_lifecycle_owners(owner_wide: DataFrame) -> DataFrame:
    """``conversion_by_lifecycle`` from per-owner session totals."""
    a = owner_wide.groupBy("user_lifecycle_stage").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("converting").alias("_conv"),
        F.sum("reached_view").alias("_v"), F.sum("reached_cart").alias("_c"),
        F.sum("reached_purchase").alias("_p"))
    return a.select("user_lifecycle_stage", "sessions",
                    ratio("_conv", "sessions").alias("conversion_rate"),
                    ratio("_c", "_v").alias("view_to_cart_rate"),
                    ratio("_p", "_c").alias("cart_to_purchase_rate"))


def category_session_funnel(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per level-1 category (the product's modal one): raw sessions that viewed,
    added to cart and bought one of its products, with the step rates.

    Facts are reduced to one row per (product, raw session) before the
    product join, and to one row per (category, session) before counting.
    """
    per_product = facts.groupBy("product_id", "user_session").agg(
        F.max("is_view").alias("_v"), F.max("is_cart_add").alias("_c"),
        F.max("is_purchase").alias("_p"))
    prod = products.select("product_id",
                           F.col("category_lvl_1").alias("product_category_lvl_1"))
    per_category = (per_product.join(prod, "product_id", "left")
                               .groupBy("product_category_lvl_1", "user_session")
                               .agg(F.max("_v").alias("_v"), F.max("_c").alias("_c"),
                                    F.max("_p").alias("_p")))
    a = per_category.groupBy("product_category_lvl_1").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.sum("_v").cast("long").alias("viewing_sessions"),
        F.sum("_c").cast("long").alias("carting_sessions"),
        F.sum("_p").cast("long").alias("buying_sessions"))
    return a.select("product_category_lvl_1", "sessions", "viewing_sessions", "carting_sessions",
                    "buying_sessions",
                    ratio("carting_sessions", "viewing_sessions").alias("view_to_cart_rate"),
                    ratio("buying_sessions", "carting_sessions").alias("cart_to_purchase_rate"))


def category_drilldown(product_users: DataFrame, products: DataFrame) -> DataFrame:
    """Event measures at every category level, from the whole shop (depth 0) to level 4.

    ``product_users`` has event totals per (product, user).  A product counts
    once at each depth that its category reaches; deeper levels are NULL.
    """
    levels = [f"category_lvl_{k}" for k in range(1, 5)]
    wide = product_users.join(products.select("product_id", "brand", *levels), "product_id", "left")
    reached = F.when(F.col(levels[0]).isNull(), 0)
    for k, level in enumerate(levels[1:], 1):
        reached = reached.when(F.col(level).isNull(), k)
    deep = wide.withColumn("depth", F.explode(F.sequence(F.lit(0), reached.otherwise(4)))).withColumns(
        {level: F.when(F.col("depth") >= k, F.col(level)) for k, level in enumerate(levels, 1)})
    total = deep.groupBy("depth", *levels).agg(
        F.sum("events").alias("events"), F.sum("revenue_cents").alias("_cents"),
        F.sum("purchases").alias("purchase_count"), F.sum("carts").alias("cart_add_count"),
        F.sum("views").alias("view_count"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("products"), F.count_distinct("brand").alias("unique_brands"))
    counts = {c: F.col(c).cast("long").alias(c) for c in total.columns if c not in ("_cents", *levels)}
    return total.select(
        counts["depth"], *levels, counts["events"], (F.col("_cents") / 100.0).alias("sum_revenue"),
        counts["purchase_count"], counts["cart_add_count"], counts["view_count"],
        ratio("purchase_count", "events").alias("purchase_rate"), ratio("cart_add_count", "events").alias("cart_add_rate"),
        counts["unique_users"], counts["products"], counts["unique_brands"])


def session_measures_by_value_bin(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Session measures by the owner's order-value and revenue bin, and the owners' mean score.

    Owners without revenue and sessions without an owner are the NULL bins.
    Each owner's score counts once, however many sessions they have.
    """
    bins = ["order_value_bin", "revenue_bin"]
    wide = sessions.join(customers.select("user_id", "rfm_score", *bins), "user_id", "left")
    measures = session_measures(wide, bins)
    owners = measures_once_per_key(wide.where("user_id is not null"), bins, "user_id", [
        F.count("user_id").cast("long").alias("users"), F.avg("rfm_score").alias("avg_rfm_score")])
    owners = owners.select(*[F.col(b).alias(f"_{b}") for b in bins], "users", "avg_rfm_score")
    same = [measures[b].eqNullSafe(owners[f"_{b}"]) for b in bins]
    return measures.join(owners, same, "left").select(
        *bins, "sessions", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "conversion_rate",
        "revenue_per_session", "view_to_cart_rate", "cart_to_purchase_rate", "bounce_rate", "avg_rfm_score")


def brand_share_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each modal brand within its level-1 category, and its share of it.

    NULL is a brand and a category of its own.  Facts are summed per product
    before the join; the category's total is a window over its brands.
    """
    sold = facts.groupBy("product_id").agg(F.sum(cents("revenue")).alias("_cents"))
    by = ["product_category_lvl_1", "product_brand"]
    brands = (sold.join(products.select("product_id", F.col("category_lvl_1").alias(by[0]),
                                        F.col("brand").alias(by[1])), "product_id", "left")
                  .groupBy(*by).agg(F.sum("_cents").alias("_cents")))
    whole = brands.withColumn("_all", F.sum("_cents").over(Window.partitionBy(by[0])))
    return whole.select(*by, (F.col("_cents") / 100.0).alias("sum_revenue"),
                        (F.col("_all") / 100.0).alias("category_revenue"), ratio("_cents", "_all").alias("revenue_share"))
