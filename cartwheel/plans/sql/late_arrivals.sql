-- needs: landed_lines
WITH m AS (SELECT max(CAST(event_time AS DATE)) AS mark FROM raw_events),
r AS (SELECT file_name, CAST(event_time AS DATE) AS event_date FROM landed_lines WHERE reason IS NULL)
SELECT file_name, event_date, count(*)::BIGINT AS late_rows, date_diff('day', event_date, m.mark)::BIGINT AS days_late
FROM r CROSS JOIN m WHERE event_date < m.mark GROUP BY file_name, event_date, m.mark
