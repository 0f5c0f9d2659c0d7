WITH p AS (
  SELECT user_id, lag(rfm_segment) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_segment,
         rfm_segment AS to_segment, row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS n
  FROM rfm_history
)
SELECT from_segment, to_segment, count(*)::BIGINT AS moves, count(DISTINCT user_id)::BIGINT AS users
FROM p WHERE n > 1 GROUP BY from_segment, to_segment
