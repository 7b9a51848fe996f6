SELECT CASE arm WHEN 'a' THEN 'control' ELSE 'test' END AS arm, count(*) AS users,
    count(*) FILTER (metric_value > 0) AS payers, sum(metric_value) AS revenue, 100 * payers / users AS paying_pct,
    revenue / users AS arpu, avg(metric_value) FILTER (metric_value > 0) AS arppu
FROM ab_results
WHERE experiment = 'promo' AND arm IN ('a', 'b') AND isfinite(metric_value)
GROUP BY ab_results.arm
