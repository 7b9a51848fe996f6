WITH measures AS (
    SELECT car_id, name, CASE WHEN isfinite(value) THEN value END AS value
    FROM cars UNPIVOT INCLUDE NULLS (
        value FOR name IN (wheelbase, carlength, carwidth, curbweight, enginesize, boreratio, horsepower, price)
    )
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
FROM measures AS a JOIN measures AS b USING (car_id)
GROUP BY ALL
