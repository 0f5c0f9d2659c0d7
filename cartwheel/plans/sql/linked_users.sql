-- needs: event_facts
-- shadow: raw_events = raw_with_landed
WITH RECURSIVE e AS (SELECT * FROM event_facts WHERE user_id IS NOT NULL),
links AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM e x JOIN e y ON x.user_session = y.user_session
), reached AS (
  SELECT a AS user_id, b AS other FROM links
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON r.other = l.a
), groups AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)
SELECT g.user_id, g.group_id, t.users AS group_users, t.purchases AS group_purchase_count, t.revenue AS group_revenue
FROM groups g JOIN (
  SELECT h.group_id, count(DISTINCT e.user_id)::BIGINT AS users, sum(e.is_purchase)::BIGINT AS purchases,
         sum(CAST(e.revenue AS DECIMAL(18,2)))::DOUBLE AS revenue
  FROM e JOIN groups h ON e.user_id = h.user_id GROUP BY h.group_id
) t ON g.group_id = t.group_id
