-- Stored snapshots whose price fell at least 10 percent since the product's previous snapshot.
WITH h AS (
    SELECT name, source, crawl_date, price,
           lag(crawl_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
    FROM price_archive
    WHERE crawl_date IS NOT NULL
    WINDOW w AS (PARTITION BY name, source ORDER BY crawl_date)
),
d AS (
    SELECT *, CAST(CAST(prev_price AS BIGINT) - CAST(price AS BIGINT) AS DOUBLE) * 100.0 / CAST(prev_price AS DOUBLE) AS drop_pct
    FROM h WHERE price IS NOT NULL AND prev_price IS NOT NULL AND prev_price > 0
)
SELECT name, source, crawl_date, prev_date, prev_price, price, drop_pct FROM d WHERE drop_pct >= 10
