SELECT car_id, string_split(car_name, ' ')[1] AS raw_make,
    CASE lower(raw_make)
        WHEN 'norvan' THEN 'norvane'
        WHEN 'kestriks' THEN 'kestrix'
        WHEN 'vd' THEN 'valdorin'
        WHEN 'valdorn' THEN 'valdorin'
        ELSE lower(raw_make)
    END AS make,
    make IS DISTINCT FROM lower(raw_make) AS corrected
FROM cars
