-- needs: product_dimension
SELECT brand, count(*)::BIGINT AS products, count(DISTINCT category_lvl_1)::BIGINT AS unique_categories
FROM product_dimension GROUP BY brand
