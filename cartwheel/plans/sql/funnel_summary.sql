-- needs: sessionize
SELECT CAST(count(*) AS BIGINT) AS sessions,
       count(*) FILTER (WHERE purchase_count > 0) / NULLIF(count(*), 0)::DOUBLE AS conversion_rate,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(*), 0)::DOUBLE AS revenue_per_session,
       1.0::DOUBLE - sum(reached_cart)::DOUBLE / NULLIF(sum(reached_view), 0)::DOUBLE AS drop_off_before_cart,
       1.0::DOUBLE - sum(reached_purchase)::DOUBLE / NULLIF(sum(reached_cart), 0)::DOUBLE AS cart_abandonment
FROM sessionize
