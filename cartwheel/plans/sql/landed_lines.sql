-- Every landed data line with its fields split (quotes respected) and the reason it fails, if any.
WITH d AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_fields
  FROM event_files WHERE line_no > 1 AND line <> ''
), f AS (
  SELECT file_name, line_no, line, len(raw_fields) AS n,
         list_transform(raw_fields, lambda x: CASE WHEN x = '' THEN NULL
                                              WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"')
                                              ELSE x END) AS fs
  FROM d
), c AS (
  SELECT *, fs[1] AS t0, try_strptime(fs[1], '%Y-%m-%d %H:%M:%S UTC') AS ts FROM f
)
SELECT file_name, line_no, line,
       CASE WHEN n <> 9 THEN 'field_count'
            WHEN t0 IS NOT NULL AND (NOT regexp_full_match(t0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') OR ts IS NULL) THEN 'bad_time'
            WHEN (fs[3] IS NOT NULL AND TRY_CAST(fs[3] AS BIGINT) IS NULL)
              OR (fs[4] IS NOT NULL AND TRY_CAST(fs[4] AS BIGINT) IS NULL)
              OR (fs[8] IS NOT NULL AND TRY_CAST(fs[8] AS BIGINT) IS NULL)
              OR (fs[7] IS NOT NULL AND TRY_CAST(fs[7] AS DOUBLE) IS NULL) THEN 'bad_number'
       END AS reason,
       timezone('UTC', ts) AS event_time, fs[2] AS event_type, TRY_CAST(fs[3] AS BIGINT) AS product_id,
       TRY_CAST(fs[4] AS BIGINT) AS category_id, fs[5] AS category_code, fs[6] AS brand,
       TRY_CAST(fs[7] AS DOUBLE) AS price, TRY_CAST(fs[8] AS BIGINT) AS user_id, fs[9] AS user_session
FROM c
