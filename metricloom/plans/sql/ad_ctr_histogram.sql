WITH ranged AS (
    SELECT *, min(ctr) OVER () AS low, max(ctr) OVER () AS high
    FROM (SELECT xyz_campaign_id, ad_clicks / nullif(impressions, 0) AS ctr FROM ads)
    WHERE ctr IS NOT NULL
)
SELECT xyz_campaign_id, bin, low + (high - low) * (bin - 1) / 20 AS bin_low, low + (high - low) * bin / 20 AS bin_high,
    count(*) FILTER (bin = least(coalesce(floor((ctr - low) * 20 / nullif(high - low, 0) + 1e-12), 0) + 1, 20)) AS ads
FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM ranged)
GROUP BY ALL
