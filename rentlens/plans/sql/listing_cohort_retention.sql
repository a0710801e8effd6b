WITH seen AS (SELECT DISTINCT id, scrape_id FROM listing_snapshots),
runs AS (SELECT scrape_id, row_number() OVER (ORDER BY scrape_id) AS n FROM (SELECT DISTINCT scrape_id FROM seen)),
cohort AS (SELECT id, min(scrape_id) AS cohort_scrape_id FROM seen GROUP BY id),
started AS (SELECT cohort_scrape_id, count(*) AS n_started FROM cohort GROUP BY cohort_scrape_id),
live AS (
  SELECT cohort_scrape_id, scrape_id, count(*) AS n_live
  FROM seen JOIN cohort USING (id)
  GROUP BY cohort_scrape_id, scrape_id
)
SELECT s.cohort_scrape_id, r.scrape_id, CAST(r.n - o.n AS INTEGER) AS runs_later, s.n_started,
  coalesce(l.n_live, 0) AS n_live, coalesce(l.n_live, 0) / s.n_started AS retention
FROM started s
JOIN runs o ON o.scrape_id = s.cohort_scrape_id
JOIN runs r ON r.n >= o.n
LEFT JOIN live l ON l.cohort_scrape_id = s.cohort_scrape_id AND l.scrape_id = r.scrape_id
