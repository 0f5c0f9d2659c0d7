-- needs: user_profiles
WITH cur AS (SELECT * FROM user_profiles WHERE user_id IS NOT NULL),
op AS (SELECT * FROM status_history WHERE valid_to IS NULL
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, version_id DESC) = 1),
ch AS (
  SELECT o.version_id FROM op o JOIN cur c ON o.user_id = c.user_id
  WHERE o.activity_status IS DISTINCT FROM c.activity_status OR o.is_churned IS DISTINCT FROM c.is_churned
     OR o.customer_ltv IS DISTINCT FROM c.customer_ltv OR o.purchase_count IS DISTINCT FROM c.purchase_count
)
SELECT * EXCLUDE (valid_to),
       CASE WHEN version_id IN (SELECT version_id FROM ch) THEN TIMESTAMPTZ '2020-04-19 01:00:00+00' ELSE valid_to END AS valid_to
FROM status_history
UNION ALL
SELECT c.*, md5(c.user_id || '|' || CAST(epoch_us(TIMESTAMPTZ '2020-04-19 01:00:00+00') AS VARCHAR)),
       TIMESTAMPTZ '2020-04-19 01:00:00+00', TIMESTAMPTZ '2020-04-19 01:00:00+00', NULL
FROM cur c LEFT JOIN op o ON o.user_id = c.user_id
WHERE o.user_id IS NULL OR o.version_id IN (SELECT version_id FROM ch)
