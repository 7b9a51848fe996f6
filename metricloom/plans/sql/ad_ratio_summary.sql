WITH ratios AS (
    SELECT xyz_campaign_id, gender, ad_clicks / nullif(impressions, 0) AS ctr,
        CASE WHEN isfinite(spent) THEN spent / nullif(ad_clicks, 0) END AS cpc
    FROM ads
)
SELECT metric,
    CASE WHEN grouping(xyz_campaign_id) = 0 THEN 'campaign' WHEN grouping(gender) = 0 THEN 'gender' ELSE 'all' END
        AS slice,
    xyz_campaign_id, gender, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum, q75 - q25 AS iqr
FROM (UNPIVOT ratios ON ctr, cpc INTO NAME metric VALUE value)
GROUP BY GROUPING SETS ((metric), (metric, xyz_campaign_id), (metric, gender))
HAVING grouping(gender) = 1 OR gender IS NOT NULL
