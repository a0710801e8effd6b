-- The 20 hosts with the most listings in the latest scrape run.
WITH c AS (
  SELECT host_id, count(DISTINCT id) AS n_listings FROM listing_snapshots
  WHERE scrape_id = (SELECT max(scrape_id) FROM listing_snapshots) GROUP BY host_id
)
SELECT host_id, n_listings, rank FROM (
  SELECT host_id, n_listings, CAST(row_number() OVER (ORDER BY n_listings DESC, host_id ASC) AS INTEGER) AS rank FROM c
) WHERE rank <= 20
