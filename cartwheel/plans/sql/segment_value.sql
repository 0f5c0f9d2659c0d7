-- needs: customers_wide
WITH a AS (
  SELECT rfm_segment_inclusive, count(*) AS customers, sum(CAST(total_revenue AS DECIMAL(18,2))) AS revenue
  FROM customers_wide WHERE rfm_segment_inclusive <> 'No RFM Score' GROUP BY rfm_segment_inclusive
)
SELECT rfm_segment_inclusive, customers::BIGINT AS customers, CAST(revenue AS DOUBLE) AS revenue,
       customers::DOUBLE / (sum(customers) OVER ())::DOUBLE AS customer_share,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM a
