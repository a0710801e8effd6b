-- Distinct listings offering each amenity per scrape run.
WITH a AS (
  SELECT scrape_id, id, unnest(TRY_CAST(TRY_CAST(amenities AS JSON) AS VARCHAR[])) AS amenity FROM listing_snapshots
)
SELECT scrape_id, amenity, count(DISTINCT id) AS n_listings FROM a WHERE amenity IS NOT NULL GROUP BY 1, 2
