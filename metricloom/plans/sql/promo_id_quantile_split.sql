WITH players AS (
    SELECT unit_id, arm, metric_value AS revenue,
        CASE WHEN revenue >= 37000 THEN 'whale' WHEN revenue > 0 THEN 'paying' ELSE 'not paying' END AS spend_segment
    FROM ab_results
    WHERE experiment = 'promo' AND arm = 'b' AND isfinite(metric_value)
),
ordered AS (
    SELECT list(unit_id::HUGEINT ORDER BY unit_id) AS ids,
        (count(*) - 1) * 19 // 20 + 1 AS place, (count(*) - 1) * 19 % 20 AS twentieths
    FROM players
),
cut AS (SELECT (ids[place] * (20 - twentieths) + coalesce(ids[place + 1], 0) * twentieths) // 20 AS id FROM ordered),
segments AS (
    SELECT CASE WHEN unit_id >= (SELECT id FROM cut) THEN 'upper' ELSE 'lower' END AS side, spend_segment,
        count(*) AS users, avg(revenue) AS revenue_mean
    FROM players
    GROUP BY side, spend_segment
)
SELECT side, spend_segment, users, users / sum(users) OVER (PARTITION BY side) AS share, revenue_mean FROM segments
