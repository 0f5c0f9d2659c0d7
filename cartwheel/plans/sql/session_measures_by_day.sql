-- needs: sessionize
SELECT session_start_date, count(*)::BIGINT AS sessions, sum(event_count)::BIGINT AS total_events,
       sum(reached_view)::BIGINT AS sessions_reached_view, sum(reached_cart)::BIGINT AS sessions_reached_cart,
       sum(reached_purchase)::BIGINT AS sessions_reached_purchase,
       count(*) FILTER (WHERE purchase_count > 0)::DOUBLE / count(*)::DOUBLE AS conversion_rate,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / count(*)::DOUBLE AS revenue_per_session,
       sum(reached_cart)::DOUBLE / NULLIF(sum(reached_view), 0)::DOUBLE AS view_to_cart_rate,
       sum(reached_purchase)::DOUBLE / NULLIF(sum(reached_cart), 0)::DOUBLE AS cart_to_purchase_rate,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE purchase_count > 0), 0)::DOUBLE AS avg_revenue_per_purchasing_session,
       count(*) FILTER (WHERE event_count = 1)::DOUBLE / count(*)::DOUBLE AS bounce_rate
FROM sessionize GROUP BY session_start_date
