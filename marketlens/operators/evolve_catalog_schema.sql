-- The seven-column catalog with the twelve added columns at their defaults.
SELECT id, name, price, sold_count, brand, source, crawled_at,
       CAST(0 AS INTEGER) AS review_count, CAST(0 AS DECIMAL(3, 2)) AS review_score,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS INTEGER) AS original_price,
       CAST(NULL AS INTEGER) AS discount_rate, CAST(NULL AS VARCHAR) AS shop_name,
       CAST(NULL AS VARCHAR) AS shop_location, CAST(NULL AS INTEGER) AS shipping_fee_est,
       CAST(NULL AS VARCHAR) AS stock_status, CAST(0 AS INTEGER) AS rating_count_1s,
       CAST(0 AS INTEGER) AS rating_count_5s, CAST(NULL AS BIGINT) AS est_monthly_revenue,
       CAST([] AS VARCHAR[]) AS imputed_fields
FROM catalog_legacy
