-- needs: events_wide
SELECT product_brand, count(*)::BIGINT AS events,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(revenue), 0)::DOUBLE AS avg_revenue_per_event,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(price), 0)::DOUBLE AS avg_price,
       sum(is_purchase)::BIGINT AS purchase_count, sum(is_cart_add)::BIGINT AS cart_add_count,
       sum(is_view)::BIGINT AS view_count, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT product_id)::BIGINT AS unique_products, count(DISTINCT user_session)::BIGINT AS unique_sessions,
       sum(is_purchase)::DOUBLE / count(*)::DOUBLE AS purchase_rate,
       sum(is_cart_add)::DOUBLE / count(*)::DOUBLE AS cart_add_rate,
       sum(is_view)::DOUBLE / NULLIF(count(DISTINCT user_session), 0)::DOUBLE AS avg_events_per_session
FROM events_wide GROUP BY product_brand
