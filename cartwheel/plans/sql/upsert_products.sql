-- needs: event_facts, upsert_categories
-- shadow: raw_events = raw_with_landed
WITH day AS (SELECT * FROM event_facts WHERE event_date = (SELECT max(event_date) FROM event_facts)),
c AS (SELECT product_id, brand, category_id, count(*) AS events FROM day GROUP BY ALL),
m AS (
  SELECT product_id, brand, category_id FROM c
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY events DESC, brand ASC NULLS LAST, category_id ASC NULLS LAST) = 1
), batch AS (
  SELECT m.product_id, m.brand, u.category_code, u.category_lvl_1, u.category_lvl_2, u.category_lvl_3, u.category_lvl_4
  FROM m LEFT JOIN upsert_categories u ON m.category_id = u.raw_category_id
)
SELECT * FROM batch
UNION ALL
SELECT product_id, brand, category_code, category_lvl_1, category_lvl_2, category_lvl_3, CAST(NULL AS VARCHAR)
FROM stored_products WHERE product_id NOT IN (SELECT product_id FROM batch)
