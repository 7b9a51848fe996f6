WITH typed AS (
    SELECT room_type,
        nullif(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS price,
        try_cast(regexp_extract(first_review, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS first_review
    FROM listings
)
SELECT room_type, year(first_review)::INTEGER AS review_year, count(*) AS listings, avg(price) AS avg_price
FROM typed
WHERE room_type IS NOT NULL AND first_review > DATE '2010-01-01'
GROUP BY ALL
