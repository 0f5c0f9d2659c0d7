-- needs: events_wide
SELECT product_category_lvl_1, sum(is_view)::BIGINT AS view_count,
       count(DISTINCT user_session)::BIGINT AS unique_sessions,
       sum(is_view)::DOUBLE / NULLIF(count(DISTINCT user_session), 0)::DOUBLE AS views_per_session
FROM events_wide GROUP BY product_category_lvl_1
