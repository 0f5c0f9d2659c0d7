-- needs: event_facts
WITH p AS (
  SELECT user_id, date_trunc('month', event_date)::DATE AS month, revenue
  FROM event_facts WHERE event_type = 'purchase' AND user_id IS NOT NULL
), f AS (SELECT user_id, min(month) AS cohort_month FROM p GROUP BY user_id),
grid AS (
  SELECT cohort_month, n AS cohort_users, unnest(range(0, date_diff('month', cohort_month,
         (SELECT max(event_date) FROM event_facts)) + 1)) AS months_since
  FROM (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month)
), b AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT user_id) AS buyers,
         count(*) AS purchases, sum(CAST(revenue AS DECIMAL(18,2)))::DOUBLE AS revenue
  FROM p JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since::BIGINT AS months_since, cohort_users::BIGINT AS cohort_users,
       coalesce(buyers, 0)::BIGINT AS buyers, coalesce(purchases, 0)::BIGINT AS purchases, revenue,
       floor((coalesce(buyers, 0) * 200000 + cohort_users) / (2 * cohort_users)) / 100000 AS buyer_rate
FROM grid LEFT JOIN b USING (cohort_month, months_since)
