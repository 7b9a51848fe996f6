WITH counts AS (
    SELECT source, installation_date::DATE AS ds, count(*) AS installs
    FROM installs
    WHERE source IS NOT NULL
    GROUP BY ALL
),
spine AS (
    SELECT source, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM counts GROUP BY source
),
filled AS (SELECT source, ds, coalesce(installs, 0) AS installs FROM spine LEFT JOIN counts USING (source, ds)),
smoothed AS (
    SELECT *, (installs + lag(installs) OVER in_time + lag(installs, 2) OVER in_time) / 3 AS rolling_mean
    FROM filled
    WINDOW in_time AS (PARTITION BY source ORDER BY ds)
)
SELECT source, ds, installs, rolling_mean,
    round_even(rolling_mean - 2.576 * sigma, 2) AS lower_bound,
    round_even(rolling_mean + 2.576 * sigma, 2) AS upper_bound,
    coalesce(installs < lower_bound OR installs > upper_bound, false) AS is_anomaly
FROM (SELECT *, stddev_pop(installs - rolling_mean) OVER (PARTITION BY source) AS sigma FROM smoothed)
