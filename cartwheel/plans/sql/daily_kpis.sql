-- needs: event_facts, sessionize
WITH e AS (
  SELECT event_date AS day, count(*) AS events, count(*) FILTER (WHERE is_purchase = 1) AS purchases,
         CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         count(DISTINCT user_id) AS unique_users, count(DISTINCT user_session) AS unique_raw_sessions
  FROM event_facts GROUP BY event_date
), s AS (
  SELECT session_start_date AS day, count(*) AS sessions_started,
         count(*) FILTER (WHERE purchase_count > 0) AS conv
  FROM sessionize GROUP BY session_start_date
)
SELECT coalesce(e.day, s.day) AS day, coalesce(e.events, 0)::BIGINT AS events,
       coalesce(e.purchases, 0)::BIGINT AS purchases, e.revenue,
       coalesce(e.unique_users, 0)::BIGINT AS unique_users,
       coalesce(e.unique_raw_sessions, 0)::BIGINT AS unique_raw_sessions,
       coalesce(s.sessions_started, 0)::BIGINT AS sessions_started,
       s.conv::DOUBLE / NULLIF(s.sessions_started, 0)::DOUBLE AS conversion_rate
FROM e FULL OUTER JOIN s ON e.day = s.day
