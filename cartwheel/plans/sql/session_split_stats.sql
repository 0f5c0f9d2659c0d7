-- needs: event_facts, event_gaps
SELECT (SELECT count(DISTINCT user_session) FROM event_facts)::BIGINT AS raw_sessions,
       (SELECT count(DISTINCT user_session) FROM event_gaps WHERE new_split = 1)::BIGINT AS split_raw_sessions,
       (SELECT count(DISTINCT user_session) FROM event_gaps WHERE new_split = 1)::DOUBLE /
         NULLIF((SELECT count(DISTINCT user_session) FROM event_facts), 0)::DOUBLE AS overlong_share,
       (SELECT count(DISTINCT session_id) FROM event_gaps)::BIGINT AS sessions,
       (SELECT count(DISTINCT session_id) FROM event_gaps WHERE split_ordinal > 0)::BIGINT AS sessions_from_splits,
       (SELECT max(s) FROM (SELECT (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS s
                            FROM event_facts GROUP BY user_session))::BIGINT AS longest_raw_span_seconds
