SELECT card_nm, count(DISTINCT card_id) AS issued, count(use_dt) AS used,
    round_even(10000 * used / issued, 0) / 100 AS rate_pct,
    round_even(median(use_dt - receive_dt), 0)::BIGINT AS median_days
FROM coupons
WHERE card_nm IS NOT NULL
GROUP BY card_nm
