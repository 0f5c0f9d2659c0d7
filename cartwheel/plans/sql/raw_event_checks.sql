SELECT check_name, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'not_null_event_time' AS check_name, count(*) FILTER (WHERE event_time IS NULL) AS failing_rows FROM raw_events
  UNION ALL SELECT 'not_null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM raw_events
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM raw_events
  UNION ALL SELECT 'not_null_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM raw_events
  UNION ALL SELECT 'not_null_price', count(*) FILTER (WHERE price IS NULL) FROM raw_events
  UNION ALL SELECT 'not_null_category_id', count(*) FILTER (WHERE category_id IS NULL) FROM raw_events
  UNION ALL SELECT 'accepted_values_event_type', count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase')) FROM raw_events)
