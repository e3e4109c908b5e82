WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur),
c AS (SELECT year(ts) AS y, month(ts) AS m, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(m AS INTEGER) AS month, avg(n) AS avg_n FROM c GROUP BY m ORDER BY month
