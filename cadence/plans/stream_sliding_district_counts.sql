WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT trim(district) AS district, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day FROM cur WHERE district IS NOT NULL),
w AS (SELECT district, CAST(day - k * INTERVAL 1 DAY AS DATE) AS window_start FROM t, range(0, 7) AS r(k) WHERE day IS NOT NULL)
SELECT district, window_start, count(*) AS n FROM w GROUP BY 1, 2 ORDER BY 1, 2
