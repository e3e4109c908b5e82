WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (
    SELECT lpad(beat, 4, '0') AS beat,
           CAST(date_trunc('week', try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week_start
    FROM cur
    WHERE beat IS NOT NULL
),
c AS (
    SELECT beat, week_start, count(*) AS n
    FROM t WHERE week_start IS NOT NULL
    GROUP BY 1, 2
),
l AS (
    SELECT beat, week_start, CAST(weekofyear(week_start) AS INTEGER) AS week, n,
           lag(n, 1) OVER w AS lag1, lag(n, 2) OVER w AS lag2, lag(n, 3) OVER w AS lag3,
           lag(n, 4) OVER w AS lag4, lag(n, 5) OVER w AS lag5, lag(n, 6) OVER w AS lag6,
           lag(n, 7) OVER w AS lag7, lag(n, 8) OVER w AS lag8
    FROM c
    WINDOW w AS (PARTITION BY beat ORDER BY week_start)
)
, r AS (SELECT * FROM l WHERE lag8 IS NOT NULL),
mu AS (SELECT avg(n) AS mean_n FROM r),
sums AS (
    SELECT sum(CAST(n - lag1 AS DOUBLE) * CAST(n - lag1 AS DOUBLE)) AS sse,
           sum((n - mean_n) * (n - mean_n)) AS sst,
           count(*) AS rows
    FROM r, mu
)
SELECT CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, rows FROM sums
