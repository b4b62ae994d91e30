-- Every planned page with how often it landed.
WITH plan AS (SELECT DISTINCT * FROM crawl_plan),
pages AS (
    SELECT crawl_date, source, query, query_rank, CAST(unnest(range(1, greatest(pages, 0) + 1)) AS INTEGER) AS page
    FROM plan
),
landings AS (
    SELECT 'Tiki' AS source, crawl_date, query, page FROM api_pages
    UNION ALL
    SELECT 'Lazada' AS source, crawl_date, query, page FROM listing_pages
),
counted AS (SELECT source, crawl_date, query, page, count(*) AS n FROM landings GROUP BY ALL)
SELECT p.crawl_date, p.source, p.query, p.query_rank, p.page,
       coalesce(c.n, 0) AS landings, coalesce(c.n, 0) > 0 AS landed
FROM pages p
LEFT JOIN counted c ON c.source = p.source AND c.crawl_date = p.crawl_date AND c.query = p.query AND c.page = p.page
