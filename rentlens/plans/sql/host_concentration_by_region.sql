-- Largest host's share of listings per region and run.
WITH b AS (SELECT DISTINCT region_name, unnest(string_split(aliases, ';')) AS alias FROM region_aliases WHERE source = 'listing'),
m AS (SELECT b.region_name, r.scrape_id, r.host_id, r.id FROM listing_snapshots r JOIN b ON r.neighbourhood_cleansed = b.alias),
per_host AS (SELECT region_name, scrape_id, host_id, count(DISTINCT id) AS n FROM m GROUP BY 1, 2, 3),
tot AS (SELECT region_name, scrape_id, count(DISTINCT id) AS n_listings FROM m GROUP BY 1, 2),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region_name, scrape_id ORDER BY n DESC, host_id ASC) AS rn FROM per_host
  ) WHERE rn = 1
)
SELECT t.region_name, t.scrape_id, t.n_listings, top.host_id AS top_host_id, top.n AS top_host_listings,
  top.n / t.n_listings AS top_share
FROM tot t JOIN top USING (region_name, scrape_id)
