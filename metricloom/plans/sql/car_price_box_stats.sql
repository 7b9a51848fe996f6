WITH priced AS (SELECT carbody, price FROM cars WHERE carbody IS NOT NULL AND isfinite(price)),
boxes AS (
    SELECT carbody, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
        quantile_cont(price, 0.75) AS q75, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
    FROM priced
    GROUP BY carbody
)
SELECT carbody, count(*) AS n, q25, median, q75,
    min(price) FILTER (price BETWEEN low AND high) AS whisker_low,
    max(price) FILTER (price BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (price < low) AS outliers_low, count(*) FILTER (price > high) AS outliers_high
FROM priced JOIN boxes USING (carbody)
GROUP BY ALL
