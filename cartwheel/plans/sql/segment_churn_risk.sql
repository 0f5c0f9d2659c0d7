-- needs: customers_wide
SELECT rfm_segment_inclusive, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE is_churned = 1)::DOUBLE / count(*)::DOUBLE AS churn_rate,
       avg(session_count)::DOUBLE AS avg_session_count,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue
FROM customers_wide GROUP BY rfm_segment_inclusive
