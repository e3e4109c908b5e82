WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
v AS (SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur)
SELECT id, case_number, ts, year, block, substr(block, 1, 5) AS block_code, iucr, primary_type,
       description, location_description,
       CASE arrest WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
       CASE domestic WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
       lpad(beat, 4, '0') AS beat, district, ward, community_area, fbi_code,
       x_coordinate, y_coordinate, latitude, longitude, updated_on
FROM v
WHERE ts IS NOT NULL AND regexp_full_match(beat, '[0-9]{1,4}')
ORDER BY id
