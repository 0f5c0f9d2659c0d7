-- needs: sessionize
WITH p AS (
  SELECT s.session_id, s.user_id, s.session_start_time,
         CAST(coalesce((SELECT sum(o.purchase_count) FROM sessionize o
                        WHERE o.user_id = s.user_id AND o.session_start_time < s.session_start_time), 0) AS BIGINT)
           AS prior_purchases
  FROM sessionize s
)
SELECT session_id, user_id, session_start_time, prior_purchases,
       CASE WHEN prior_purchases = 0 THEN 'Non-customers' WHEN prior_purchases <= 5 THEN 'Repeat'
            ELSE 'Loyal' END AS purchase_history_group
FROM p
