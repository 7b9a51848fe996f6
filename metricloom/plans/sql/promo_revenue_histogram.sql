WITH players AS (
    SELECT unit_id, arm, metric_value AS revenue,
        CASE WHEN revenue >= 37000 THEN 'whale' WHEN revenue > 0 THEN 'paying' ELSE 'not paying' END AS spend_segment
    FROM ab_results
    WHERE experiment = 'promo' AND arm IN ('a', 'b') AND metric_value > 0 AND isfinite(metric_value)
),
ranged AS (
    SELECT *, min(revenue) OVER segment AS low, max(revenue) OVER segment AS high
    FROM players
    WINDOW segment AS (PARTITION BY spend_segment)
)
SELECT spend_segment, arm, bin,
    low + (high - low) * (bin - 1) / 10 AS bin_low, low + (high - low) * bin / 10 AS bin_high,
    count(*) FILTER (bin = greatest(ceil((revenue - low) * 10 / nullif(high - low, 0) - 1e-12), 1)) AS users
FROM (SELECT *, unnest(range(1, 11))::INTEGER AS bin FROM ranged)
GROUP BY ALL
