WITH audience AS (
    SELECT source, installation_date::DATE AS ds, count(DISTINCT device_id) AS y
    FROM installs
    WHERE source IS NOT NULL AND device_id IS NOT NULL AND install_cost = 0
    GROUP BY ALL
)
SELECT source, ds, y, coalesce(names, []) AS holiday_names,
    row_number() OVER (PARTITION BY source ORDER BY ds DESC) <= 30 AS is_holdout
FROM audience LEFT JOIN (SELECT ds, list(holiday ORDER BY holiday) AS names FROM holidays GROUP BY ds) USING (ds)
