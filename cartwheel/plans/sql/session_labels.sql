-- needs: sessionize
SELECT session_id,
       CAST(CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS BIGINT) AS is_converting,
       CASE WHEN session_length < 150 OR event_count < 3 THEN 'Low'
            WHEN session_length <= 600 AND event_count <= 10 THEN 'Medium' ELSE 'High' END AS quality_tier,
       CASE WHEN session_length <= 60 THEN 'Very Short (0-60s)' WHEN session_length <= 300 THEN 'Short (61-300s)'
            WHEN session_length <= 600 THEN 'Medium (301-600s)' ELSE 'Long (600+s)' END AS length_bucket
FROM sessionize
