-- needs: event_facts, product_dimension, customers_wide
WITH c AS (
  SELECT user_id, product_id, event_time, price FROM event_facts WHERE event_type = 'cart' AND user_id IS NOT NULL
), b AS (
  SELECT user_id, product_id, max(event_time) AS bought FROM event_facts WHERE event_type = 'purchase'
  GROUP BY user_id, product_id
), open_carts AS (
  SELECT c.*, max(c.event_time) OVER (PARTITION BY c.user_id, c.product_id) AS last_cart_time
  FROM c LEFT JOIN b ON c.user_id = b.user_id AND c.product_id = b.product_id
  WHERE b.bought IS NULL OR c.event_time > b.bought
)
SELECT o.user_id, o.product_id, o.last_cart_time,
       min(o.price) FILTER (WHERE o.event_time = o.last_cart_time) AS price, count(*)::BIGINT AS cart_additions,
       date_diff('day', CAST(o.last_cart_time AS DATE), (SELECT max(event_date) FROM event_facts))::BIGINT
         AS days_since_cart,
       p.category_lvl_1 AS product_category_lvl_1, w.rfm_segment_inclusive
FROM open_carts o LEFT JOIN product_dimension p ON o.product_id = p.product_id
LEFT JOIN customers_wide w ON o.user_id = w.user_id
GROUP BY o.user_id, o.product_id, o.last_cart_time, p.category_lvl_1, w.rfm_segment_inclusive
