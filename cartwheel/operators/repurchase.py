"""The chance that a customer buys again soon, learned from the shop's own past.

A logistic regression is fitted on how customers stood one horizon before the
day of the prediction and on whether they bought within it, so that no event
after that day is needed.  It is then applied to how they stand on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the model sees of a customer; days count back from the day of the prediction.
FEATURES = ["purchase_days", "purchase_log_days", "activity_log_days", "log_purchases"]


def customer_standing(facts: DataFrame, day: dt.date) -> DataFrame:
    """Recency and number of purchases of everybody who bought up to ``day``."""
    bought = F.col("is_purchase") == 1
    seen = (facts.where(F.col("user_id").isNotNull() & (F.col("event_date") <= F.lit(day))).groupBy("user_id")
                 .agg(F.max(F.when(bought, F.col("event_date"))).alias("_bought"),
                      F.max("event_date").alias("_seen"), F.sum("is_purchase").alias("_purchases"))
                 .where(F.col("_bought").isNotNull()))
    since = F.datediff(F.lit(day), "_bought").cast("double")
    return seen.select("user_id", since.alias("purchase_days"), F.log1p(since).alias("purchase_log_days"),
                       F.log1p(F.datediff(F.lit(day), "_seen")).alias("activity_log_days"),
                       F.log1p("_purchases").alias("log_purchases"))


def buyers_after(facts: DataFrame, day: dt.date) -> DataFrame:
    """Users with a purchase after ``day``, each with ``bought_again`` 1."""
    return (facts.where((F.col("is_purchase") == 1) & F.col("user_id").isNotNull()
                        & (F.col("event_date") > F.lit(day)))
                 .select("user_id").distinct().withColumn("bought_again", F.lit(1).cast("long")))


def with_outcome(standing: DataFrame, buyers: DataFrame) -> DataFrame:
    return standing.join(buyers, "user_id", "left").fillna(0, ["bought_again"])


def repurchase_chance(past: DataFrame, day: dt.date, horizon: int = 60) -> DataFrame:
    """Per customer of ``past`` (facts up to ``day``): the chance of a purchase in the next ``horizon`` days.

    Where the past shows only one outcome there is nothing to learn; the chance
    is then one half on the day of a purchase and halves every 30 days.
    """
    start = day - dt.timedelta(days=horizon)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = with_outcome(customer_standing(past, start), buyers_after(past, start))
    now = customer_standing(past, day)
    outcomes = known.agg(F.min("bought_again"), F.max("bought_again")).first()
    if outcomes[0] == outcomes[1]:
        return now.select("user_id", F.pow(F.lit(0.5), 1 + F.col("purchase_days") / 30).alias("probability"))
    model = LogisticRegression(labelCol="bought_again", regParam=0.01).fit(vectors.transform(known))
    # As a column: the fitted model object holds the session, which cannot be
    # sent to tasks once the session has observed counts of any query.
    margin = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(model.intercept))
    return now.select("user_id", (1 / (1 + F.exp(-margin))).alias("probability"))
