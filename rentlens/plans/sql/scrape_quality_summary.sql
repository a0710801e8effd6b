-- Row, listing, repeat, late and missing-value counts per scrape run.
WITH r AS (SELECT DISTINCT * FROM listing_snapshots),
d AS (
  SELECT scrape_id, last_scraped AS scrape_date FROM (
    SELECT scrape_id, last_scraped,
      row_number() OVER (PARTITION BY scrape_id ORDER BY count(*) DESC, last_scraped ASC) AS rn
    FROM listing_snapshots GROUP BY scrape_id, last_scraped
  ) WHERE rn = 1
),
distinct_rows AS (SELECT scrape_id, count(*) AS n_distinct FROM r GROUP BY scrape_id)
SELECT s.scrape_id, count(*) AS n_rows, count(DISTINCT s.id) AS n_listings,
  count(*) - any_value(x.n_distinct) AS n_repeats,
  count(*) FILTER (WHERE s.last_scraped <> d.scrape_date) AS n_late,
  count(*) FILTER (WHERE s.price IS NULL) AS n_no_price,
  count(*) FILTER (WHERE s.latitude IS NULL OR s.longitude IS NULL) AS n_no_coordinates
FROM listing_snapshots s JOIN d USING (scrape_id) JOIN distinct_rows x USING (scrape_id)
GROUP BY s.scrape_id
