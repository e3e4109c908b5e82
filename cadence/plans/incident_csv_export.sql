WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
v AS (SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur)
SELECT CAST(id AS VARCHAR) AS id,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
       block, iucr,
       CASE arrest WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' END AS arrest,
       lpad(beat, 4, '0') AS beat, district,
       CAST(year AS VARCHAR) AS year,
       strftime(updated_on, '%Y-%m-%d %H:%M:%S') AS updated_on
FROM v
WHERE ts IS NOT NULL AND regexp_full_match(beat, '[0-9]{1,4}')
ORDER BY v.id
