WITH hosts AS (SELECT DISTINCT host_id, host_verifications FROM listings WHERE experiences_offered != 'none')
SELECT verification, count(*) AS occurrences
FROM (SELECT unnest(string_split(replace(trim(host_verifications, '[]'), '''', ''), ', ')) AS verification FROM hosts)
GROUP BY verification
