-- needs: events_wide
WITH a AS (
  SELECT product_brand, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
         sum(is_purchase)::BIGINT AS purchase_count, count(*)::BIGINT AS events,
         count(DISTINCT user_id)::BIGINT AS unique_users
  FROM events_wide WHERE product_brand IS NOT NULL GROUP BY product_brand
), r AS (
  SELECT *, row_number() OVER (ORDER BY sum_revenue DESC, product_brand ASC) AS rk
  FROM a WHERE sum_revenue IS NOT NULL AND sum_revenue <> 0
)
SELECT rk::BIGINT AS rank, product_brand, sum_revenue, purchase_count, events, unique_users,
       purchase_count::DOUBLE / events::DOUBLE AS purchase_rate
FROM r WHERE rk <= 10
