-- Listings, rows, entire homes, active dates and mean price per host.
WITH r AS (SELECT DISTINCT id, scrape_id, host_id, room_type, last_scraped, price FROM listing_snapshots)
SELECT host_id, count(DISTINCT id) AS n_listings, count(*) AS n_rows,
  count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN id END) AS n_entire,
  min(last_scraped) AS first_scraped, max(last_scraped) AS last_scraped,
  avg(TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)) AS mean_price
FROM r GROUP BY host_id
