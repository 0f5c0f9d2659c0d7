-- needs: event_facts, event_gaps
WITH i AS (
  SELECT DISTINCT g.session_id, f.product_id FROM event_facts f JOIN event_gaps g ON f.event_id = g.event_id
  WHERE f.event_type = 'purchase'
), n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM i a JOIN i b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, pairs.n::BIGINT AS baskets_both, x.n::BIGINT AS baskets_a, y.n::BIGINT AS baskets_b,
       (pairs.n * (SELECT count(DISTINCT session_id) FROM i))::DOUBLE / (x.n * y.n)::DOUBLE AS lift
FROM pairs JOIN n x ON product_a = x.product_id JOIN n y ON product_b = y.product_id
