-- Stored catalog observations whose product and day are not in the stored history yet.
SELECT c.name, c.source, CAST(c.crawled_at AS DATE) AS crawl_date, c.price, c.sold_count
FROM catalog_legacy c
WHERE c.source IS NOT NULL AND c.crawled_at IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM price_archive a
      WHERE a.name = c.name AND a.source = c.source AND a.crawl_date = CAST(c.crawled_at AS DATE)
  )
