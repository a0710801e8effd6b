-- Clean listing rows: NULL numbers as -1, NULL text as 'Null', price as truncated int.
SELECT id, scrape_id, last_scraped, coalesce(host_id, -1) AS host_id,
  coalesce(host_response_rate, 'Null') AS host_response_rate,
  coalesce(neighbourhood_cleansed, 'Null') AS neighbourhood_cleansed,
  coalesce(latitude, -1.0) AS latitude, coalesce(bedrooms, -1) AS bedrooms,
  coalesce(review_scores_rating, -1.0) AS review_scores_rating, first_review,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS price
FROM listing_snapshots
