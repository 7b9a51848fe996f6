SELECT ad_id, xyz_campaign_id, ad_clicks / nullif(impressions, 0) AS ctr,
    CASE WHEN isfinite(spent) THEN spent / nullif(ad_clicks, 0) END AS cpc,
    round_even(10000 * approved_conversion::DOUBLE / nullif(ad_clicks, 0), 0) / 100 AS conversion_pct
FROM ads
