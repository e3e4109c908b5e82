WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT lpad(beat, 4, '0') AS beat, date_trunc('hour', try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS window_start FROM cur WHERE beat IS NOT NULL)
SELECT beat, window_start, count(*) AS n FROM t WHERE window_start IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
