-- Periods of unchanged cleaned price per listing.
WITH r AS (
  SELECT DISTINCT id, scrape_id, last_scraped,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
  FROM listing_snapshots
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(price) OVER w IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS new_period
  FROM r WINDOW w AS (PARTITION BY id ORDER BY last_scraped, scrape_id)
),
numbered AS (
  SELECT *, sum(new_period) OVER (PARTITION BY id ORDER BY last_scraped, scrape_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM flagged
),
periods AS (
  SELECT id, period, min(last_scraped) AS valid_from, any_value(price) AS price, CAST(count(*) AS INTEGER) AS n_scrapes
  FROM numbered GROUP BY id, period
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, price, n_scrapes
FROM periods
