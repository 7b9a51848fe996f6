WITH players AS (
    SELECT uid, reg_ts, date_trunc('month', make_timestamp(reg_ts * 1000000))::DATE AS cohort
    FROM registrations
    WHERE reg_ts >= (
        SELECT epoch(date_trunc('month', make_timestamp(max(reg_ts) * 1000000) - INTERVAL 372 DAY)) FROM registrations
    )
),
visits AS (
    SELECT uid, cohort, least((auth_ts - reg_ts) // 2678400, 9999)::INTEGER AS period
    FROM players JOIN logins USING (uid)
    WHERE auth_ts >= reg_ts
)
SELECT * FROM visits WHERE period <= 12
