WITH typed AS (
    SELECT room_type,
        nullif(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS price,
        nullif(regexp_extract(review_scores_rating, '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS rating
    FROM listings
    WHERE room_type IS NOT NULL
)
SELECT room_type, count(*) AS listings, quantile_cont(price, 0.75) AS price_q75, count(rating) AS rated,
    avg(rating) AS mean_rating, avg(price) FILTER (rating IS NOT NULL) AS mean_price
FROM typed
GROUP BY room_type
