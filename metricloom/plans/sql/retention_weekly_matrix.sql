WITH players AS (
    SELECT uid, reg_ts, date_trunc('week', make_timestamp(reg_ts * 1000000))::DATE AS cohort
    FROM registrations
    WHERE reg_ts >= (
        SELECT epoch(date_trunc('week', make_timestamp(max(reg_ts) * 1000000) - INTERVAL 105 DAY)) FROM registrations
    )
),
visits AS (
    SELECT uid, cohort, least((auth_ts - reg_ts) // 604800, 9999)::INTEGER AS period
    FROM players JOIN logins USING (uid)
    WHERE auth_ts >= reg_ts
),
cells AS (SELECT cohort, period, count(DISTINCT uid) AS users FROM visits WHERE period <= 15 GROUP BY ALL)
SELECT cohort,
    max(users) FILTER (period = 0) AS p0, max(users) FILTER (period = 1) AS p1,
    max(users) FILTER (period = 2) AS p2, max(users) FILTER (period = 3) AS p3,
    max(users) FILTER (period = 4) AS p4, max(users) FILTER (period = 5) AS p5,
    max(users) FILTER (period = 6) AS p6, max(users) FILTER (period = 7) AS p7,
    max(users) FILTER (period = 8) AS p8, max(users) FILTER (period = 9) AS p9,
    max(users) FILTER (period = 10) AS p10, max(users) FILTER (period = 11) AS p11,
    max(users) FILTER (period = 12) AS p12, max(users) FILTER (period = 13) AS p13,
    max(users) FILTER (period = 14) AS p14, max(users) FILTER (period = 15) AS p15
FROM cells
GROUP BY cohort
