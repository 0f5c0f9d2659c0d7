-- One raw row per event key; the survivor has the lowest price, then brand, category id, code.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_time, event_type, product_id, user_id, user_session
      ORDER BY price ASC NULLS LAST, brand ASC NULLS LAST, category_id ASC NULLS LAST,
               category_code ASC NULLS LAST) AS survivor
  FROM raw_events)
WHERE survivor = 1
