-- needs: event_facts, product_dimension
SELECT depth::BIGINT AS depth, category_lvl_1, category_lvl_2, category_lvl_3, category_lvl_4, count(*)::BIGINT AS events,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
       sum(is_purchase)::BIGINT AS purchase_count, sum(is_cart_add)::BIGINT AS cart_add_count, sum(is_view)::BIGINT AS view_count,
       sum(is_purchase)::DOUBLE / count(*) AS purchase_rate, sum(is_cart_add)::DOUBLE / count(*) AS cart_add_rate,
       count(DISTINCT user_id)::BIGINT AS unique_users, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT product_brand)::BIGINT AS unique_brands
FROM (
  SELECT 0 AS depth, NULL::VARCHAR AS category_lvl_1, NULL::VARCHAR AS category_lvl_2, NULL::VARCHAR AS category_lvl_3, NULL::VARCHAR AS category_lvl_4, e.*, p.brand AS product_brand
  FROM event_facts e LEFT JOIN product_dimension p USING (product_id)
  UNION ALL
  SELECT 1 AS depth, p.category_lvl_1 AS category_lvl_1, NULL::VARCHAR AS category_lvl_2, NULL::VARCHAR AS category_lvl_3, NULL::VARCHAR AS category_lvl_4, e.*, p.brand AS product_brand
  FROM event_facts e LEFT JOIN product_dimension p USING (product_id) WHERE p.category_lvl_1 IS NOT NULL
  UNION ALL
  SELECT 2 AS depth, p.category_lvl_1 AS category_lvl_1, p.category_lvl_2 AS category_lvl_2, NULL::VARCHAR AS category_lvl_3, NULL::VARCHAR AS category_lvl_4, e.*, p.brand AS product_brand
  FROM event_facts e LEFT JOIN product_dimension p USING (product_id) WHERE p.category_lvl_1 IS NOT NULL AND p.category_lvl_2 IS NOT NULL
  UNION ALL
  SELECT 3 AS depth, p.category_lvl_1 AS category_lvl_1, p.category_lvl_2 AS category_lvl_2, p.category_lvl_3 AS category_lvl_3, NULL::VARCHAR AS category_lvl_4, e.*, p.brand AS product_brand
  FROM event_facts e LEFT JOIN product_dimension p USING (product_id) WHERE p.category_lvl_1 IS NOT NULL AND p.category_lvl_2 IS NOT NULL AND p.category_lvl_3 IS NOT NULL
  UNION ALL
  SELECT 4 AS depth, p.category_lvl_1 AS category_lvl_1, p.category_lvl_2 AS category_lvl_2, p.category_lvl_3 AS category_lvl_3, p.category_lvl_4 AS category_lvl_4, e.*, p.brand AS product_brand
  FROM event_facts e LEFT JOIN product_dimension p USING (product_id) WHERE p.category_lvl_1 IS NOT NULL AND p.category_lvl_2 IS NOT NULL AND p.category_lvl_3 IS NOT NULL AND p.category_lvl_4 IS NOT NULL
)
GROUP BY ALL
