WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur WHERE arrest = 'true'),
k AS (
    SELECT 'hour' AS dimension, CAST(hour(ts) AS INTEGER) AS value FROM t WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'day_of_week', CAST(dayofweek(ts) + 1 AS INTEGER) FROM t WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'month', CAST(month(ts) AS INTEGER) FROM t WHERE ts IS NOT NULL
)
SELECT dimension, value, count(*) AS n FROM k GROUP BY 1, 2 ORDER BY 1, 2
