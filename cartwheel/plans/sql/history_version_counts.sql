SELECT 'rfm' AS history, CAST(valid_from AS DATE) AS snapshot_date, count(*)::BIGINT AS versions,
       count(DISTINCT user_id)::BIGINT AS users, count(*) FILTER (WHERE valid_to IS NULL)::BIGINT AS still_open
FROM rfm_history GROUP BY 2
UNION ALL
SELECT 'status', CAST(valid_from AS DATE), count(*)::BIGINT, count(DISTINCT user_id)::BIGINT,
       count(*) FILTER (WHERE valid_to IS NULL)::BIGINT
FROM status_history GROUP BY 2
