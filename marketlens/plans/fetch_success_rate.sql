-- Product-page fetching per day.
WITH per_url AS (
    SELECT crawl_date, product_url,
           count(*) AS a,
           count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s,
           count(*) FILTER (WHERE status = 0) AS t,
           count(*) FILTER (WHERE attempt = 2) AS r
    FROM product_pages GROUP BY ALL
)
SELECT crawl_date,
       CAST(sum(a) AS BIGINT) AS attempts, CAST(sum(s) AS BIGINT) AS successes,
       CAST(sum(t) AS BIGINT) AS timeouts, CAST(sum(r) AS BIGINT) AS retries,
       count(*) AS urls, count(*) FILTER (WHERE s = 0) AS urls_unrated,
       CAST(sum(s) AS DOUBLE) / CAST(sum(a) AS DOUBLE) AS success_share
FROM per_url GROUP BY crawl_date
