-- needs: sessionize, sessions_wide
WITH a AS (
  SELECT w.user_lifecycle_stage, count(*) AS sessions, count(*) FILTER (WHERE s.purchase_count > 0) AS conv,
         sum(s.reached_view) AS v, sum(s.reached_cart) AS c, sum(s.reached_purchase) AS p
  FROM sessionize s JOIN sessions_wide w USING (session_id) GROUP BY w.user_lifecycle_stage
)
SELECT user_lifecycle_stage, sessions::BIGINT AS sessions, conv::DOUBLE / sessions::DOUBLE AS conversion_rate,
       c::DOUBLE / NULLIF(v, 0)::DOUBLE AS view_to_cart_rate, p::DOUBLE / NULLIF(c, 0)::DOUBLE AS cart_to_purchase_rate
FROM a
