-- needs: sessions_wide
SELECT rfm_segment_inclusive, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE purchase_count > 0)::DOUBLE / count(*)::DOUBLE AS conversion_rate,
       count(DISTINCT user_id)::BIGINT AS users
FROM sessions_wide GROUP BY rfm_segment_inclusive
