"""Event measures by category, brand and customer segment in every combination, with subtotals.

The fields are joined to the events once, and the rows summed per product, user and
session are stored.  Counts and money add up, so they are summed once for each combination
of the three fields and then for its subtotals.  Distinct users, products and sessions
don't: all combinations in which an id occurs are gathered beside it, in one row, and
laid out in the eight groupings after that.  So only ids and their combinations are
shuffled, never the eightfold rows, and no group meets in one task before it has been
summed in parts.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.reports import event_measure_columns
from cartwheel.operators.topics import visits_wide
from cartwheel.sources.tables import staged

#: Flag of a grouping field, and the field.
FIELDS = {"by_category": "product_category_lvl_1", "by_brand": "product_brand", "by_segment": "rfm_segment_inclusive"}
_SUMS = {"events": "events", "revenue_cents": "_rev", "revenue_n": "_rev_n", "price_cents": "_price",
         "price_n": "_price_n", "purchases": "purchase_count", "carts": "cart_add_count", "views": "view_count"}
_IDS = {"user_id": "unique_users", "product_id": "unique_products", "user_session": "unique_sessions"}
_KEYS = [*FIELDS, *FIELDS.values()]


def _in_all_groupings(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the fields; fields outside it are NULL."""
    subsets = [F.struct(*[F.lit(used).alias(flag) for flag, used in zip(FIELDS, chosen, strict=True)])
               for chosen in product((True, False), repeat=len(FIELDS))]
    sent = rows.select(F.inline(F.array(*subsets)), "*")
    return sent.withColumns({field: F.when(F.col(flag), F.col(field)) for flag, field in FIELDS.items()})


def _distinct_ids(wide: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct non-NULL ids in every grouping."""
    combined = wide.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.collect_set(F.struct(*FIELDS.values())).alias("_found"))
    # all rows of an id are in one task by now, so removing repeats moves nothing
    distinct = _in_all_groupings(combined.select(column, F.inline("_found"))).distinct()
    return distinct.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias(name))


def event_measures_cube(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The thirteen event measures for each combination that occurs, and for all subtotals.

    ``by_category``, ``by_brand`` and ``by_segment`` tell which fields a row is grouped
    by; in such a field NULL is a value of its own.
    """
    fields = list(FIELDS.values())
    wide = staged(visits_wide(facts, products, customers).drop("user_activity_status"), "visits")
    sums = wide.groupBy(*fields).agg(*[F.sum(c).alias(name) for c, name in _SUMS.items()])
    parts = [_in_all_groupings(sums).groupBy(*_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in _SUMS.values()])]
    parts += [_distinct_ids(wide, column, name) for column, name in _IDS.items()]

    # a union keeps NULL fields together, which a join on them would not
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = merged.groupBy(*_KEYS).agg(
        *[F.max(c).alias(c) for c in _SUMS.values()],
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in _IDS.values()])
    return event_measure_columns(totals, _KEYS)
