WITH players AS (
    SELECT uid, reg_ts, date_trunc('day', make_timestamp(reg_ts * 1000000))::DATE AS cohort
    FROM registrations
    WHERE reg_ts >= epoch(DATE '2020-06-22')
),
visits AS (
    SELECT uid, cohort, least((auth_ts - reg_ts) // 86400, 9999)::INTEGER AS period
    FROM players JOIN logins USING (uid)
    WHERE auth_ts >= reg_ts
),
cells AS (
    SELECT cohort, period::INTEGER AS period, count(*) AS users
    FROM (SELECT cohort, unnest(generate_series(0, least(max(period), 30))) AS period FROM visits GROUP BY uid, cohort)
    GROUP BY ALL
)
SELECT cohort, period, users, users / max(users) FILTER (period = 0) OVER (PARTITION BY cohort) AS share
FROM cells
QUALIFY period > 0 AND cohort < max(cohort) OVER ()
