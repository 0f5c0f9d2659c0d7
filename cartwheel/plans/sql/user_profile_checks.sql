-- needs: user_profiles
SELECT check_name, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'not_null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failing_rows FROM user_profiles
  UNION ALL SELECT 'not_null_first_event_time', count(*) FILTER (WHERE first_event_time IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_first_event_date', count(*) FILTER (WHERE first_event_date IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_last_event_time', count(*) FILTER (WHERE last_event_time IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_last_event_date', count(*) FILTER (WHERE last_event_date IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_session_count', count(*) FILTER (WHERE session_count IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_event_count', count(*) FILTER (WHERE event_count IS NULL) FROM user_profiles
  UNION ALL SELECT 'not_null_has_purchase_history', count(*) FILTER (WHERE has_purchase_history IS NULL) FROM user_profiles
  UNION ALL SELECT 'unique_user_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_activity_status', count(*) FILTER (WHERE activity_status IS NOT NULL AND activity_status NOT IN ('active', 'declining', 'at_risk', 'churned', 'prospect')) FROM user_profiles
  UNION ALL SELECT 'accepted_values_data_quality_flag', count(*) FILTER (WHERE data_quality_flag IS NOT NULL AND data_quality_flag NOT IN ('missing_sessions', 'anomalous_session_ratio')) FROM user_profiles
  UNION ALL SELECT 'non_negative_total_revenue', count(*) FILTER (WHERE total_revenue < 0) FROM user_profiles
  UNION ALL SELECT 'non_negative_avg_order_value', count(*) FILTER (WHERE avg_order_value < 0) FROM user_profiles
  UNION ALL SELECT 'non_negative_customer_ltv', count(*) FILTER (WHERE customer_ltv < 0) FROM user_profiles)
