WITH complete AS (
    SELECT fueltype, aspiration, carbody, drivewheel, enginetype, cylindernumber
    FROM (SELECT * FROM cars WHERE COLUMNS(*) IS NOT NULL)
    WHERE isfinite(COLUMNS('wheelbase|carlength|carwidth|curbweight|enginesize|boreratio|horsepower|price'))
),
counts AS (
    SELECT column_name, value, count(*) AS cars
    FROM (UNPIVOT complete ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
),
names AS (
    SELECT unnest(['fueltype', 'aspiration', 'carbody', 'drivewheel', 'enginetype', 'cylindernumber']) AS column_name
)
SELECT column_name, coalesce(sum(cars), 0)::BIGINT AS n, count(value) AS distinct_values,
    first(value ORDER BY cars DESC, value) AS top_value, max(cars) AS top_count, top_count / n AS top_share
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
