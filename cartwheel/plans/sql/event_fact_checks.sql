-- needs: event_facts
SELECT check_name, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'not_null_event_time' AS check_name, count(*) FILTER (WHERE event_time IS NULL) AS failing_rows FROM event_facts
  UNION ALL SELECT 'not_null_event_date', count(*) FILTER (WHERE event_date IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_user_session', count(*) FILTER (WHERE user_session IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_is_purchase', count(*) FILTER (WHERE is_purchase IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_is_cart_add', count(*) FILTER (WHERE is_cart_add IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_is_view', count(*) FILTER (WHERE is_view IS NULL) FROM event_facts
  UNION ALL SELECT 'not_null_event_id', count(*) FILTER (WHERE event_id IS NULL) FROM event_facts
  UNION ALL SELECT 'non_negative_revenue', count(*) FILTER (WHERE revenue < 0) FROM event_facts
  UNION ALL SELECT 'unique_event_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM event_facts WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
