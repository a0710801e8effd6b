-- Review-score correlation matrix per room type, 2023-09-06 reviewed rows.
WITH r AS (
  SELECT coalesce(room_type, 'Null') AS room_type,
    coalesce(review_scores_rating, -1) AS review_scores_rating, coalesce(review_scores_accuracy, -1) AS review_scores_accuracy,
    coalesce(review_scores_cleanliness, -1) AS review_scores_cleanliness, coalesce(review_scores_checkin, -1) AS review_scores_checkin,
    coalesce(review_scores_communication, -1) AS review_scores_communication, coalesce(review_scores_location, -1) AS review_scores_location,
    coalesce(review_scores_value, -1) AS review_scores_value
  FROM listing_snapshots WHERE last_scraped = DATE '2023-09-06' AND number_of_reviews > 0
),
l AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM r) ON COLUMNS(* EXCLUDE (rid, room_type)) INTO NAME x VALUE vx
)
SELECT a.room_type, a.x, b.x AS y, CASE WHEN isnan(corr(b.vx, a.vx)) THEN NULL ELSE corr(b.vx, a.vx) END AS corr
FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.room_type, a.x, b.x
