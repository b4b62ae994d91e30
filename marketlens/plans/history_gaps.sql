-- Per stored product: first and last day, days seen, NULL prices and the longest gap.
WITH dated AS (SELECT * FROM price_archive WHERE crawl_date IS NOT NULL),
days AS (SELECT DISTINCT name, source, crawl_date FROM dated),
gaps AS (
    SELECT name, source, count(*) AS days_seen, max(gap) AS max_gap
    FROM (
        SELECT name, source,
               datediff('day', lag(crawl_date) OVER (PARTITION BY name, source ORDER BY crawl_date), crawl_date) AS gap
        FROM days
    ) GROUP BY ALL
),
base AS (
    SELECT name, source, min(crawl_date) AS first_date, max(crawl_date) AS last_date,
           count(*) FILTER (WHERE price IS NULL) AS null_prices
    FROM dated GROUP BY ALL
)
SELECT b.name, b.source, b.first_date, b.last_date, g.days_seen, b.null_prices,
       CAST(coalesce(g.max_gap, 0) AS INTEGER) AS max_gap_days
FROM base b JOIN gaps g ON b.name IS NOT DISTINCT FROM g.name AND b.source IS NOT DISTINCT FROM g.source
