-- needs: events_wide
SELECT product_category_lvl_1,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Champions') AS DOUBLE) AS champions,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Loyal Customers') AS DOUBLE) AS loyal_customers,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Potential Loyalists') AS DOUBLE) AS potential_loyalists,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Recent Customers') AS DOUBLE) AS recent_customers,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Promising') AS DOUBLE) AS promising,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Needs Attention') AS DOUBLE) AS needs_attention,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'About To Sleep') AS DOUBLE) AS about_to_sleep,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'At Risk') AS DOUBLE) AS at_risk,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'Lost') AS DOUBLE) AS lost,
  CAST(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE rfm_segment_inclusive = 'No RFM Score') AS DOUBLE) AS no_rfm_score
FROM events_wide GROUP BY product_category_lvl_1
