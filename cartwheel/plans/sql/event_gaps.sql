-- needs: event_facts
WITH times AS (
  SELECT DISTINCT user_session, epoch_us(event_time) AS t FROM event_facts
), gaps AS (
  SELECT user_session, t,
         (t - lag(t) OVER (PARTITION BY user_session ORDER BY t)) // 1000000 AS gap
  FROM times
), ordinals AS (
  SELECT user_session, t, gap,
         CASE WHEN gap > 3600 THEN 1 ELSE 0 END AS new_split,
         sum(CASE WHEN gap > 3600 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_session ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS split_ordinal
  FROM gaps
)
SELECT f.event_id, f.user_session, f.event_time,
       CAST(o.gap AS BIGINT) AS seconds_since_previous,
       CAST(o.new_split AS BIGINT) AS new_split,
       CAST(o.split_ordinal AS BIGINT) AS split_ordinal,
       CASE WHEN o.split_ordinal = 0 THEN f.user_session
            ELSE f.user_session || '_timeout_' || CAST(o.split_ordinal AS VARCHAR) END AS session_id
FROM event_facts f JOIN ordinals o
  ON f.user_session = o.user_session AND epoch_us(f.event_time) = o.t
