-- needs: events_wide
WITH a AS (
  SELECT product_category_lvl_1, sum(is_cart_add)::DOUBLE / count(*)::DOUBLE AS cart_add_rate,
         sum(is_purchase)::DOUBLE / count(*)::DOUBLE AS purchase_rate
  FROM events_wide GROUP BY product_category_lvl_1
)
SELECT product_category_lvl_1, cart_add_rate, purchase_rate, cart_add_rate - purchase_rate AS cart_gap,
       1.0::DOUBLE - purchase_rate / NULLIF(cart_add_rate, 0) AS abandoned_share
FROM a
