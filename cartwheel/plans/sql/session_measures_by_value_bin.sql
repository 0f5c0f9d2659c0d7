-- needs: sessionize, customers_wide, rfm_segments
SELECT order_value_bin, revenue_bin, sum(n)::BIGINT AS sessions, count(user_id)::BIGINT AS users,
       sum(converting)::DOUBLE / sum(n) AS conversion_rate,
       CAST(sum(revenue) AS DOUBLE) / sum(n)::DOUBLE AS revenue_per_session,
       sum(carted)::DOUBLE / NULLIF(sum(viewed), 0) AS view_to_cart_rate,
       sum(bought)::DOUBLE / NULLIF(sum(carted), 0) AS cart_to_purchase_rate,
       sum(bounced)::DOUBLE / sum(n) AS bounce_rate, avg(rfm_score) AS avg_rfm_score
FROM (
  SELECT s.user_id, c.order_value_bin, c.revenue_bin, r.rfm_score, count(*) AS n,
         count(*) FILTER (WHERE s.purchase_count > 0) AS converting,
         sum(CAST(s.total_revenue AS DECIMAL(18,2))) AS revenue, sum(s.reached_view) AS viewed,
         sum(s.reached_cart) AS carted, sum(s.reached_purchase) AS bought,
         count(*) FILTER (WHERE s.event_count = 1) AS bounced
  FROM sessionize s LEFT JOIN customers_wide c ON s.user_id = c.user_id LEFT JOIN rfm_segments r ON s.user_id = r.user_id
  GROUP BY ALL)
GROUP BY order_value_bin, revenue_bin
