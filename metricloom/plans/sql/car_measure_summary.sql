SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM cars UNPIVOT (
    value FOR column_name IN (wheelbase, carlength, carwidth, curbweight, enginesize, boreratio, horsepower, price)
)
WHERE isfinite(value)
GROUP BY column_name
