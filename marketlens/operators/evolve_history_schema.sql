-- The seven-column price history with the five added columns at their defaults.
SELECT id, name, source, price, sold_count, crawl_date, created_at,
       CAST(NULL AS BIGINT) AS est_monthly_revenue, CAST(0 AS INTEGER) AS review_count,
       CAST(0 AS DECIMAL(3, 2)) AS review_score, CAST(NULL AS VARCHAR) AS brand, CAST(NULL AS VARCHAR) AS category
FROM price_archive
