SELECT year(make_timestamp(reg_ts * 1000000))::INTEGER AS reg_year, count(*) AS players,
    count(*) / sum(count(*)) OVER () AS share
FROM registrations
GROUP BY reg_year
