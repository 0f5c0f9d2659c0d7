-- needs: user_profiles
SELECT activity_status, count(*)::BIGINT AS users, sum(session_count)::BIGINT AS total_sessions,
       sum(event_count)::BIGINT AS total_events,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(total_revenue), 0)::DOUBLE AS avg_revenue_per_user,
       sum(purchase_count)::BIGINT AS total_purchases, avg(purchase_count)::DOUBLE AS avg_purchase_count,
       avg(session_count)::DOUBLE AS avg_session_count,
       CAST(sum(CAST(customer_ltv AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(customer_ltv), 0)::DOUBLE AS avg_ltv,
       CAST(sum(CAST(avg_order_value AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(avg_order_value), 0)::DOUBLE AS avg_aov,
       count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned_user_count,
       count(*) FILTER (WHERE is_churned = 1)::DOUBLE / count(*)::DOUBLE AS churn_rate,
       avg(days_since_last_purchase)::DOUBLE AS avg_days_since_last_purchase,
       avg(customer_lifespan_days)::DOUBLE AS avg_customer_lifespan,
       count(*) FILTER (WHERE purchase_count > 0)::BIGINT AS purchaser_count,
       count(*) FILTER (WHERE purchase_count > 0)::DOUBLE / count(*)::DOUBLE AS purchaser_rate
FROM user_profiles GROUP BY activity_status
