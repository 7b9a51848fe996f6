SELECT arm, segment, count(*) AS n, avg(metric_value) AS mean, stddev_samp(metric_value) AS std,
    min(metric_value) AS minimum, quantile_cont(metric_value, 0.25) AS q25, quantile_cont(metric_value, 0.5) AS median,
    quantile_cont(metric_value, 0.75) AS q75, max(metric_value) AS maximum,
    mean - 1.959964 * std / sqrt(n) AS ci_low, mean + 1.959964 * std / sqrt(n) AS ci_high
FROM ab_results
WHERE experiment = 'button' AND arm IS NOT NULL AND segment IS NOT NULL AND isfinite(metric_value)
GROUP BY arm, segment
