-- Latest row per listing by (last_scraped, scrape_id).
SELECT id, scrape_id, last_scraped, host_id, name, room_type, price, latitude, number_of_reviews
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) AS rn
  FROM listing_snapshots
) WHERE rn = 1
