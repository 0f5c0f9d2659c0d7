-- needs: event_facts, product_dimension, user_profiles, rfm_segments
WITH s AS (
  SELECT f.user_id, p.category_lvl_1 AS category, sum(CAST(f.revenue AS DECIMAL(18,2))) AS r
  FROM event_facts f JOIN product_dimension p ON f.product_id = p.product_id
  WHERE f.event_type = 'purchase' AND p.category_lvl_1 IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY r DESC NULLS LAST, category) = 1
)
SELECT r.user_id, r.rfm_segment, u.activity_status, u.total_revenue, u.avg_order_value, u.days_since_last_purchase,
       top.category AS top_category, top.r::DOUBLE AS top_category_revenue
FROM rfm_segments r JOIN user_profiles u ON r.user_id = u.user_id LEFT JOIN top ON r.user_id = top.user_id
WHERE r.rfm_segment IN ('At Risk', 'Needs Attention')
