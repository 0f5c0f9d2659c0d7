-- needs: events_wide
SELECT product_category_lvl_1, count(*)::BIGINT AS events,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS sum_revenue,
       sum(is_purchase)::BIGINT AS purchase_count,
       sum(is_purchase)::DOUBLE / count(*)::DOUBLE AS purchase_rate
FROM events_wide GROUP BY product_category_lvl_1
