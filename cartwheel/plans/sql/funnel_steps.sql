-- needs: sessionize
WITH a AS (SELECT count(*) AS n, sum(reached_view) AS v, sum(reached_cart) AS c, sum(reached_purchase) AS p FROM sessionize)
SELECT 'view' AS step, 1::BIGINT AS step_order, coalesce(v, 0)::BIGINT AS sessions, coalesce(v, 0)::DOUBLE / NULLIF(n, 0)::DOUBLE AS share_of_sessions FROM a
UNION ALL SELECT 'cart', 2, coalesce(c, 0)::BIGINT, coalesce(c, 0)::DOUBLE / NULLIF(n, 0)::DOUBLE FROM a
UNION ALL SELECT 'purchase', 3, coalesce(p, 0)::BIGINT, coalesce(p, 0)::DOUBLE / NULLIF(n, 0)::DOUBLE FROM a
