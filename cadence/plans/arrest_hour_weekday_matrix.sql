WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur WHERE arrest = 'true')
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
