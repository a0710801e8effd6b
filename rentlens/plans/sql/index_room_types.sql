-- Room types numbered from 0.0 in descending order.
SELECT room_type, CAST(row_number() OVER (ORDER BY room_type COLLATE "binary" DESC) - 1 AS DOUBLE) AS room_type_i
FROM (SELECT DISTINCT room_type FROM listing_snapshots WHERE room_type IS NOT NULL)
