-- needs: rfm_segments
WITH cur AS (SELECT * FROM rfm_segments WHERE user_id IS NOT NULL),
op AS (SELECT * FROM rfm_history WHERE valid_to IS NULL
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, version_id DESC) = 1),
ch AS (
  SELECT o.version_id FROM op o JOIN cur c ON o.user_id = c.user_id
  WHERE o.rfm_segment IS DISTINCT FROM c.rfm_segment OR o.rfm_score IS DISTINCT FROM c.rfm_score
     OR o.recency_score IS DISTINCT FROM c.recency_score OR o.frequency_score IS DISTINCT FROM c.frequency_score
     OR o.monetary_score IS DISTINCT FROM c.monetary_score
)
SELECT user_id, recency_score, frequency_score, monetary_score, rfm_score, rfm_segment, version_id,
       updated_at, valid_from,
       CASE WHEN version_id IN (SELECT version_id FROM ch) THEN TIMESTAMPTZ '2020-04-19 01:00:00+00' ELSE valid_to END AS valid_to
FROM rfm_history
UNION ALL
SELECT c.user_id, c.recency_score, c.frequency_score, c.monetary_score, c.rfm_score, c.rfm_segment,
       md5(c.user_id || '|' || CAST(epoch_us(TIMESTAMPTZ '2020-04-19 01:00:00+00') AS VARCHAR)),
       TIMESTAMPTZ '2020-04-19 01:00:00+00', TIMESTAMPTZ '2020-04-19 01:00:00+00', NULL
FROM cur c LEFT JOIN op o ON o.user_id = c.user_id
WHERE o.user_id IS NULL OR o.version_id IN (SELECT version_id FROM ch)
