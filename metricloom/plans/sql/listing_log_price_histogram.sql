WITH offers AS (
    SELECT room_type, nullif(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS price
    FROM listings
    WHERE experiences_offered != 'none' AND room_type IS NOT NULL
),
ranged AS (
    SELECT room_type, ln(price) AS x, min(ln(price)) OVER () AS low, max(ln(price)) OVER () AS high
    FROM offers
    WHERE price > 0
)
SELECT room_type, bin, low + (high - low) * (bin - 1) / 50 AS bin_low, low + (high - low) * bin / 50 AS bin_high,
    count(*) FILTER (bin = least(coalesce(floor((x - low) * 50 / nullif(high - low, 0) + 1e-12), 0) + 1, 50))
        AS listings
FROM (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM ranged)
GROUP BY ALL
