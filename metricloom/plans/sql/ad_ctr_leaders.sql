SELECT row_number() OVER (ORDER BY ctr DESC, ad_id)::INTEGER AS place, *
FROM (SELECT ad_id, xyz_campaign_id, impressions, ad_clicks / nullif(impressions, 0) AS ctr FROM ads)
WHERE ctr IS NOT NULL
QUALIFY place <= 10
