-- needs: event_facts
-- shadow: raw_events = raw_with_landed
WITH day AS (SELECT * FROM event_facts WHERE event_date = (SELECT max(event_date) FROM event_facts)),
b AS (
  SELECT category_id AS raw_category_id, min(category_code) AS category_code
  FROM day WHERE category_id IS NOT NULL GROUP BY category_id
), batch AS (
  SELECT raw_category_id, category_code,
         string_split(category_code, '.')[1] AS category_lvl_1, string_split(category_code, '.')[2] AS category_lvl_2,
         string_split(category_code, '.')[3] AS category_lvl_3, string_split(category_code, '.')[4] AS category_lvl_4
  FROM b
)
SELECT * FROM batch
UNION ALL
SELECT raw_category_id, category_code, category_lvl_1, category_lvl_2, category_lvl_3, category_lvl_4
FROM stored_categories WHERE raw_category_id NOT IN (SELECT raw_category_id FROM batch)
