-- needs: customers_wide
SELECT revenue_bin, count(*)::BIGINT AS users,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
       count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS user_share
FROM customers_wide GROUP BY revenue_bin
