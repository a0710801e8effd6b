-- Rows stamped on another date than their scrape run's most common date.
WITH r AS (SELECT DISTINCT id, scrape_id, last_scraped FROM listing_snapshots),
d AS (
  SELECT scrape_id, last_scraped AS scrape_date FROM (
    SELECT scrape_id, last_scraped,
      row_number() OVER (PARTITION BY scrape_id ORDER BY count(*) DESC, last_scraped ASC) AS rn
    FROM r GROUP BY scrape_id, last_scraped
  ) WHERE rn = 1
)
SELECT r.id, r.scrape_id, r.last_scraped, d.scrape_date,
  CAST(date_diff('day', d.scrape_date, r.last_scraped) AS INTEGER) AS days_late
FROM r JOIN d USING (scrape_id)
WHERE r.last_scraped <> d.scrape_date
