-- needs: event_facts, product_dimension, customers_wide
SELECT f.event_id, f.event_date, f.event_type, f.user_id, f.user_session, f.price, f.revenue,
       f.is_purchase, f.is_cart_add, f.is_view, f.product_id, p.brand AS product_brand,
       p.category_lvl_1 AS product_category_lvl_1, c.activity_status AS user_activity_status,
       c.rfm_segment_inclusive
FROM event_facts f
LEFT JOIN product_dimension p ON f.product_id = p.product_id
LEFT JOIN customers_wide c ON f.user_id = c.user_id
