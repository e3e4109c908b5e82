WITH fs AS (SELECT id, min(updated_on) AS first_seen FROM incident_reports GROUP BY id),
cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts, fs.first_seen FROM cur JOIN fs USING (id))
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE first_seen > ts + INTERVAL 7 DAY) AS late_7d,
       count(*) FILTER (WHERE first_seen > ts + INTERVAL 365 DAY) AS late_365d
FROM t WHERE ts IS NOT NULL
GROUP BY 1 ORDER BY 1
