-- needs: customers_wide
SELECT lifecycle_stage, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned_user_count,
       count(*) FILTER (WHERE is_churned = 1)::DOUBLE / count(*)::DOUBLE AS churn_rate,
       count(*) FILTER (WHERE purchase_count > 0)::BIGINT AS purchaser_count,
       count(*) FILTER (WHERE purchase_count > 0)::DOUBLE / count(*)::DOUBLE AS purchaser_rate,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue
FROM customers_wide GROUP BY lifecycle_stage
