-- needs: event_facts
SELECT user_session, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events,
       max(user_id) AS owner_user_id
FROM event_facts GROUP BY user_session HAVING count(DISTINCT user_id) > 1
