-- Listing columns typed by the data dictionary's words.
SELECT TRY_CAST(id AS INTEGER) AS id, scrape_id, TRY_CAST(host_id AS INTEGER) AS host_id,
  CASE WHEN host_is_superhost IN ('t', 'true') THEN true WHEN host_is_superhost IN ('f', 'false') THEN false END AS host_is_superhost,
  CASE WHEN host_has_profile_pic IN ('t', 'true') THEN true WHEN host_has_profile_pic IN ('f', 'false') THEN false END AS host_has_profile_pic,
  CASE WHEN host_identity_verified IN ('t', 'true') THEN true WHEN host_identity_verified IN ('f', 'false') THEN false END AS host_identity_verified,
  TRY_CAST(host_listings_count AS INTEGER) AS host_listings_count,
  TRY_CAST(host_total_listings_count AS INTEGER) AS host_total_listings_count,
  CASE WHEN has_availability IN ('t', 'true') THEN true WHEN has_availability IN ('f', 'false') THEN false END AS has_availability,
  CASE WHEN instant_bookable IN ('t', 'true') THEN true WHEN instant_bookable IN ('f', 'false') THEN false END AS instant_bookable,
  price
FROM listing_snapshots
