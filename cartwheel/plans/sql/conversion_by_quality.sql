-- needs: sessionize, session_labels
WITH a AS (
  SELECT l.quality_tier, count(*) AS sessions, count(*) FILTER (WHERE s.purchase_count > 0) AS conv,
         sum(s.reached_view) AS v, sum(s.reached_cart) AS c, sum(s.reached_purchase) AS p
  FROM sessionize s JOIN session_labels l USING (session_id) GROUP BY l.quality_tier
)
SELECT quality_tier, sessions::BIGINT AS sessions,
       sessions::DOUBLE / (sum(sessions) OVER ())::DOUBLE AS session_share,
       conv::DOUBLE / sessions::DOUBLE AS conversion_rate,
       c::DOUBLE / NULLIF(v, 0)::DOUBLE AS view_to_cart_rate,
       p::DOUBLE / NULLIF(c, 0)::DOUBLE AS cart_to_purchase_rate
FROM a
