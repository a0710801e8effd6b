-- Live, new and gone listings per scrape run.
WITH p AS (SELECT DISTINCT scrape_id, id FROM listing_snapshots),
runs AS (
  SELECT scrape_id, min(last_scraped) AS scrape_date FROM listing_snapshots GROUP BY scrape_id
),
ordered AS (SELECT scrape_id, lag(scrape_id) OVER (ORDER BY scrape_id) AS prev_id, scrape_date FROM runs),
firsts AS (SELECT id, min(scrape_id) AS first_id FROM p GROUP BY id)
SELECT o.scrape_id, o.scrape_date,
  (SELECT count(*) FROM p WHERE p.scrape_id = o.scrape_id) AS n_listings,
  (SELECT count(*) FROM firsts f WHERE f.first_id = o.scrape_id) AS n_new,
  (SELECT count(*) FROM p q WHERE q.scrape_id = o.prev_id
     AND NOT EXISTS (SELECT 1 FROM p c WHERE c.scrape_id = o.scrape_id AND c.id = q.id)) AS n_gone
FROM ordered o
