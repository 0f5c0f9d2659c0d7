-- needs: event_facts, product_dimension
WITH s AS (
  SELECT p.category_lvl_1 AS product_category_lvl_1, f.user_session,
         max(f.is_view) AS v, max(f.is_cart_add) AS c, max(f.is_purchase) AS b
  FROM event_facts f LEFT JOIN product_dimension p ON f.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT product_category_lvl_1, count(*)::BIGINT AS sessions, sum(v)::BIGINT AS viewing_sessions,
       sum(c)::BIGINT AS carting_sessions, sum(b)::BIGINT AS buying_sessions,
       sum(c)::DOUBLE / NULLIF(sum(v), 0)::DOUBLE AS view_to_cart_rate,
       sum(b)::DOUBLE / NULLIF(sum(c), 0)::DOUBLE AS cart_to_purchase_rate
FROM s GROUP BY 1
