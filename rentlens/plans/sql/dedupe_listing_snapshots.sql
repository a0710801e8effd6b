-- Distinct scrape rows.
SELECT DISTINCT id, scrape_id, last_scraped, host_id, name, price, latitude, review_scores_rating
FROM listing_snapshots
