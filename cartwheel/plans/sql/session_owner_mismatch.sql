-- needs: event_facts, event_gaps, sessionize
WITH n AS (
  SELECT g.session_id, f.user_id, count(*) AS events
  FROM event_facts f JOIN event_gaps g ON f.event_id = g.event_id WHERE f.user_id IS NOT NULL GROUP BY 1, 2
)
SELECT n.session_id, s.user_id AS owner_user_id, n.user_id AS other_user_id, o.events::BIGINT AS owner_events,
       n.events::BIGINT AS other_events,
       (SELECT count(*) FROM sessionize x WHERE x.user_id = n.user_id)::BIGINT AS other_session_count,
       NOT EXISTS (SELECT 1 FROM sessionize x WHERE x.user_id = n.user_id) AS left_without_sessions
FROM n JOIN sessionize s ON n.session_id = s.session_id AND n.user_id <> s.user_id
JOIN n o ON o.session_id = s.session_id AND o.user_id = s.user_id
