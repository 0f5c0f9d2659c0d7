WITH s AS (
  SELECT user_id, valid_from, activity_status,
         lag(activity_status) OVER (PARTITION BY user_id ORDER BY valid_from) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS n
  FROM status_history
), k AS (
  SELECT user_id, valid_from, activity_status FROM s
  WHERE n = 1 OR activity_status IS DISTINCT FROM prev
), p AS (
  SELECT user_id, lag(activity_status) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_status,
         activity_status AS to_status, row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS n
  FROM k
)
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT user_id)::BIGINT AS users
FROM p WHERE n > 1 GROUP BY from_status, to_status
