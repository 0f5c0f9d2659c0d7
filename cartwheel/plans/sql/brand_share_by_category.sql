-- needs: events_wide
WITH b AS (
  SELECT product_category_lvl_1, product_brand, sum(CAST(revenue AS DECIMAL(18,2))) AS r
  FROM events_wide GROUP BY 1, 2
), c AS (
  SELECT product_category_lvl_1, sum(CAST(revenue AS DECIMAL(18,2))) AS r FROM events_wide GROUP BY 1
)
SELECT b.product_category_lvl_1, b.product_brand, b.r::DOUBLE AS sum_revenue, c.r::DOUBLE AS category_revenue,
       b.r::DOUBLE / NULLIF(c.r::DOUBLE, 0) AS revenue_share
FROM b JOIN c ON b.product_category_lvl_1 IS NOT DISTINCT FROM c.product_category_lvl_1
