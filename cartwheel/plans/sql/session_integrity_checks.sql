-- needs: sessionize, user_profiles
SELECT check_name, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'not_null_session_id' AS check_name, count(*) FILTER (WHERE session_id IS NULL) AS failing_rows FROM sessionize
  UNION ALL SELECT 'not_null_session_start_time', count(*) FILTER (WHERE session_start_time IS NULL) FROM sessionize
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM sessionize
  UNION ALL SELECT 'not_null_session_end_time', count(*) FILTER (WHERE session_end_time IS NULL) FROM sessionize
  UNION ALL SELECT 'not_null_event_count', count(*) FILTER (WHERE event_count IS NULL) FROM sessionize
  UNION ALL SELECT 'not_null_unique_product_count', count(*) FILTER (WHERE unique_product_count IS NULL) FROM sessionize
  UNION ALL SELECT 'unique_session_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sessionize WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_funnel_stage', count(*) FILTER (WHERE funnel_stage IS NOT NULL AND funnel_stage NOT IN ('purchase', 'cart', 'view', 'no_activity')) FROM sessionize
  UNION ALL SELECT 'non_negative_total_revenue', count(*) FILTER (WHERE total_revenue < 0) FROM sessionize
  UNION ALL SELECT 'non_negative_session_length', count(*) FILTER (WHERE session_length < 0) FROM sessionize
  UNION ALL SELECT 'relationships_user_id', count(*) FROM sessionize s WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.user_id = s.user_id)
  UNION ALL SELECT 'expression_end_after_start', count(*) FILTER (WHERE session_end_time < session_start_time) FROM sessionize)
