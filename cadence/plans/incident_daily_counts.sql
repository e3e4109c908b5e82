WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts, arrest FROM cur)
SELECT CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE arrest = 'true') AS arrests
FROM t WHERE ts IS NOT NULL
GROUP BY 1 ORDER BY 1
