WITH campaigns AS (
    SELECT fb_campaign_id, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        CASE WHEN sum(impressions) > 0 THEN ln(sum(impressions)) END AS log_impressions
    FROM ads
    GROUP BY fb_campaign_id
)
SELECT fb_campaign_id, impressions, log_impressions,
    CASE WHEN log_impressions IS NOT NULL THEN
        least(coalesce(floor((log_impressions - low) * 50 / nullif(high - low, 0) + 1e-12), 0) + 1, 50)
    END::INTEGER AS bin
FROM (SELECT *, min(log_impressions) OVER () AS low, max(log_impressions) OVER () AS high FROM campaigns)
