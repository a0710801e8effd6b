-- Cleaned price against the same listing's previous scrape row.
WITH r AS (
  SELECT DISTINCT id, scrape_id, last_scraped,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
  FROM listing_snapshots
),
w AS (
  SELECT *, lag(price) OVER o AS prev_price, lag(last_scraped) OVER o AS prev_last_scraped, row_number() OVER o AS pos
  FROM r WINDOW o AS (PARTITION BY id ORDER BY last_scraped, scrape_id)
)
SELECT id, scrape_id, last_scraped, price, prev_price, prev_last_scraped,
  CASE WHEN prev_price <> 0 THEN CAST(price AS DOUBLE) / prev_price - 1 END AS change
FROM w WHERE pos > 1
