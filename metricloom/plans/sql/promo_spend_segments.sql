WITH players AS (
    SELECT unit_id, arm, metric_value AS revenue,
        CASE WHEN revenue >= 37000 THEN 'whale' WHEN revenue > 0 THEN 'paying' ELSE 'not paying' END AS spend_segment
    FROM ab_results
    WHERE experiment = 'promo' AND arm IN ('a', 'b') AND isfinite(metric_value)
),
segments AS (
    SELECT CASE arm WHEN 'a' THEN 'control' ELSE 'test' END AS arm, spend_segment,
        count(*) AS users, sum(revenue) AS revenue_sum, avg(revenue) AS revenue_mean
    FROM players
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY arm) AS user_share,
    revenue_sum / nullif(sum(revenue_sum) OVER (PARTITION BY arm), 0) AS revenue_share
FROM segments
