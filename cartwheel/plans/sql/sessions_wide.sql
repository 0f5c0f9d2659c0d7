-- needs: sessionize, customers_wide, user_profiles
SELECT s.session_id, s.user_id, s.session_start_date, s.event_count, s.purchase_count, s.total_revenue,
       s.session_length, s.funnel_stage, c.activity_status AS user_activity_status,
       c.lifecycle_stage AS user_lifecycle_stage, c.is_churned AS user_is_churned,
       u.data_quality_flag AS user_data_quality_flag, c.rfm_segment_inclusive, c.rfm_score
FROM sessionize s
LEFT JOIN customers_wide c ON s.user_id = c.user_id
LEFT JOIN user_profiles u ON s.user_id = u.user_id
