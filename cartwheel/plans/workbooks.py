"""Three workbooks of reports, filled from stored tables: the raw log is never read."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import reports, sessions, topics
from cartwheel.sources.tables import staged


def stored_reports(read: Callable[[str], DataFrame]) -> dict[str, dict[str, DataFrame]]:
    """The reports of each workbook.

    ``read`` gives a stored table by name, such as ``Warehouse.read``: event_facts,
    sessionize, product_dimension, user_profiles, rfm_segments.  What several reports
    need of events and owners is summed once and stored.
    """
    facts, visits, products = read("event_facts"), read("sessionize"), read("product_dimension")
    profiles = read("user_profiles")
    customers = staged(topics.customers_wide(profiles, read("rfm_segments")), "customers-wide")
    owners = staged(topics.user_session_wide(visits, customers), "owner-sessions")
    bought = staged(topics.product_user_wide(facts, products, customers), "product-users")
    return {
        "conversion_funnel_workbook": {
            "funnel_summary": reports.funnel_summary(visits),
            "funnel_steps": reports.funnel_steps(visits),
            "conversion_by_segment": reports.conversion_by_segment_owners(owners),
            "conversion_by_quality": reports.conversion_by_quality(sessions.with_labels(visits)),
            "conversion_by_lifecycle": reports.conversion_by_lifecycle_owners(owners),
        },
        "customer_segmentation_workbook": {
            "customer_summary": reports.customer_summary(profiles),
            "segment_value": reports.segment_value(customers),
            "segment_churn_risk": reports.segment_churn_risk(customers),
            "segment_order_value": reports.segment_order_value(customers),
            "ltv_distribution": reports.ltv_distribution(customers),
        },
        "product_category_performance_workbook": {
            "category_performance": reports.category_performance_totals(bought),
            "category_cart_gap": reports.category_cart_gap_totals(bought),
            "category_browse_depth": reports.category_browse_depth_sessions(
                topics.product_session_wide(facts, products)),
            "category_segment_revenue": reports.category_segment_revenue_totals(bought),
            "top_sellers": reports.top_sellers_totals(bought, "product_brand", 10),
        },
    }


def _cells(report: DataFrame, workbook: str, name: str) -> DataFrame:
    """A row for each number of a report; its one text column, if any, names the row."""
    texts = [f.name for f in report.schema.fields if isinstance(f.dataType, T.StringType)]
    numbers = [c for c in report.columns if c not in texts]
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    group = F.col(texts[0]) if texts else F.lit(None).cast("string")
    return report.select(F.lit(workbook).alias("workbook"), F.lit(name).alias("report"), group.alias("group_value"),
                         F.inline(cells))


def workbook_rows(read: Callable[[str], DataFrame]) -> DataFrame:
    """All numbers of all workbooks: workbook, report, group_value, measure, value."""
    cells = [_cells(report, workbook, name) for workbook, found in stored_reports(read).items()
             for name, report in found.items()]
    return reduce(DataFrame.unionByName, cells)
