-- Counting landings of planned pages 1..N.
WITH landings AS (
    SELECT 'Tiki' AS source, crawl_date, query, query_rank, page, fetched_at FROM api_pages
    UNION ALL
    SELECT 'Lazada' AS source, crawl_date, query, query_rank, page, fetched_at FROM listing_pages
),
counting AS (
    SELECT source, crawl_date, query, page, arg_max_null(query_rank, fetched_at) AS query_rank,
           max(fetched_at) AS fetched_at
    FROM landings GROUP BY ALL
),
plan AS (SELECT DISTINCT crawl_date, source, query, pages FROM crawl_plan)
SELECT c.source, c.crawl_date, c.query, c.query_rank, c.page, c.fetched_at
FROM counting c JOIN plan p ON p.crawl_date = c.crawl_date AND p.source = c.source AND p.query = c.query
WHERE c.page BETWEEN 1 AND p.pages
