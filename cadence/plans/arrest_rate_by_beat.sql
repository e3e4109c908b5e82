WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
)
SELECT lpad(beat, 4, '0') AS beat, count(*) AS n,
       count(*) FILTER (WHERE arrest = 'true') AS arrests,
       count(*) FILTER (WHERE arrest = 'true') / CAST(count(*) AS DOUBLE) AS arrest_rate
FROM cur WHERE beat IS NOT NULL
GROUP BY 1 ORDER BY 1
