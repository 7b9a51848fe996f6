WITH players AS (
    SELECT uid, reg_ts, least(((SELECT max(auth_ts) FROM logins) - reg_ts) // 86400, 1501) AS finished_days
    FROM registrations
    WHERE reg_ts <= (SELECT max(auth_ts) FROM logins)
),
visits AS (
    SELECT DISTINCT uid, (auth_ts - reg_ts) // 86400 AS period
    FROM players JOIN logins USING (uid)
    WHERE auth_ts >= reg_ts
)
SELECT period::INTEGER AS period, count(*) AS eligible, count(visits.uid) AS users, users / eligible AS share
FROM (SELECT uid, unnest(range(finished_days)) AS period FROM players) LEFT JOIN visits USING (uid, period)
GROUP BY period
