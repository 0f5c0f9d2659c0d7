-- needs: user_profiles
SELECT count(*)::BIGINT AS users, count(*) FILTER (WHERE purchase_count = 0)::BIGINT AS non_customers,
       count(*) FILTER (WHERE purchase_count > 0)::DOUBLE / NULLIF(count(*), 0)::DOUBLE AS purchaser_rate,
       CAST(sum(CAST(customer_ltv AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(customer_ltv), 0)::DOUBLE AS avg_ltv,
       count(*) FILTER (WHERE is_churned = 1)::DOUBLE / NULLIF(count(*), 0)::DOUBLE AS churn_rate
FROM user_profiles
