-- The counting (latest) landing of every search page of both sources, with its landing count.
WITH landings AS (
    SELECT 'Tiki' AS source, crawl_date, query, query_rank, page, fetched_at, status, body AS content
    FROM api_pages
    UNION ALL
    SELECT 'Lazada' AS source, crawl_date, query, query_rank, page, fetched_at, CAST(NULL AS INTEGER), html
    FROM listing_pages
)
SELECT source, crawl_date, query,
       arg_max_null(query_rank, fetched_at) AS query_rank,
       page,
       max(fetched_at) AS fetched_at,
       arg_max_null(status, fetched_at) AS status,
       arg_max_null(content, fetched_at) AS content,
       count(*) AS landings
FROM landings
GROUP BY source, crawl_date, query, page
