WITH players AS (
    SELECT uid, reg_ts, date_trunc('month', make_timestamp(reg_ts * 1000000))::DATE AS cohort
    FROM registrations
    WHERE reg_ts >= epoch(DATE '2018-01-01')
),
visits AS (
    SELECT uid, cohort, least((auth_ts - reg_ts) // 2678400, 9999)::INTEGER AS period
    FROM players JOIN logins USING (uid)
    WHERE auth_ts >= reg_ts
)
SELECT cohort, visits, count(*) AS players
FROM (SELECT uid, cohort, count(*) AS visits FROM visits WHERE period BETWEEN 2 AND 48 GROUP BY ALL)
GROUP BY ALL
