-- needs: user_profiles, rfm_segments
SELECT u.user_id, u.activity_status, u.purchase_count, u.total_revenue, u.avg_order_value,
       u.is_churned, u.session_count,
       CASE WHEN u.purchase_count = 0 THEN 'Prospect' WHEN u.purchase_count = 1 THEN 'First-Time Buyer'
            WHEN u.purchase_count BETWEEN 2 AND 5 THEN 'Repeat Customer' ELSE 'Loyal Customer' END AS lifecycle_stage,
       CASE WHEN u.avg_order_value < 50 THEN '$0-50' WHEN u.avg_order_value < 100 THEN '$50-100'
            WHEN u.avg_order_value < 200 THEN '$100-200' WHEN u.avg_order_value < 400 THEN '$200-400'
            WHEN u.avg_order_value IS NOT NULL THEN '$400+' END AS order_value_bin,
       CASE WHEN u.total_revenue < 100 THEN '$0-100' WHEN u.total_revenue < 250 THEN '$100-250'
            WHEN u.total_revenue < 500 THEN '$250-500' WHEN u.total_revenue < 1000 THEN '$500-1000'
            WHEN u.total_revenue < 2500 THEN '$1000-2500' WHEN u.total_revenue IS NOT NULL THEN '$2500+' END AS revenue_bin,
       coalesce(r.rfm_segment, 'No RFM Score') AS rfm_segment_inclusive,
       r.recency_score, r.frequency_score, r.monetary_score, r.rfm_score
FROM user_profiles u LEFT JOIN rfm_segments r ON u.user_id = r.user_id
