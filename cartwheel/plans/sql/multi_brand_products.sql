-- needs: dedupe_events
SELECT CAST(product_id AS VARCHAR) AS product_id,
       CAST(count(DISTINCT lower(brand)) AS BIGINT) AS brand_count,
       min(lower(brand)) AS first_brand,
       max(lower(brand)) AS last_brand,
       CAST(count(*) AS BIGINT) AS events
FROM dedupe_events
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT lower(brand)) > 1
