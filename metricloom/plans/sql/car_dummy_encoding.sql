WITH entries AS (
    SELECT car_id, unnest([fueltype, aspiration, carbody, drivewheel, enginetype, cylindernumber]) AS value,
        unnest(range(6)) AS place
    FROM cars
),
levels AS (SELECT place, list_sort(list_distinct(list(value))) AS levels FROM entries GROUP BY place)
SELECT car_id, list(coalesce(list_position(levels, value), 0) - 1 ORDER BY place) AS codes,
    flatten(list([(level IS NOT DISTINCT FROM value)::INTEGER FOR level IN levels[2:]] ORDER BY place)) AS dummies
FROM entries JOIN levels USING (place)
GROUP BY car_id
