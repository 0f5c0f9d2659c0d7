-- needs: customers_wide
SELECT rfm_segment_inclusive,
       CAST(sum(CAST(avg_order_value AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(avg_order_value), 0)::DOUBLE AS avg_aov,
       count(*) FILTER (WHERE is_churned = 1)::DOUBLE / count(*)::DOUBLE AS churn_rate
FROM customers_wide GROUP BY rfm_segment_inclusive
