-- needs: event_facts, sessionize, user_profiles
SELECT (SELECT count(*) FROM event_facts)::BIGINT AS fact_events,
       (SELECT sum(event_count) FROM sessionize)::BIGINT AS session_events,
       (SELECT sum(event_count) FROM user_profiles)::BIGINT AS profile_events,
       (SELECT CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) FROM event_facts) AS fact_revenue,
       (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) FROM sessionize) AS session_revenue,
       (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) FROM user_profiles) AS profile_revenue
