WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
s AS (
    SELECT lpad(beat, 4, '0') AS beat,
           count(*) FILTER (WHERE year = 2015) AS c0,
           count(*) FILTER (WHERE year = 2016) AS c1,
           count(*) FILTER (WHERE year = 2017) AS c2,
           count(*) FILTER (WHERE year = 2018) AS c3,
           count(*) FILTER (WHERE year = 2019) AS c4
    FROM cur
    WHERE year BETWEEN 2015 AND 2019 AND beat IS NOT NULL
    GROUP BY 1
),
m AS (
    SELECT *, c0 + c1 + c2 + c3 + c4 AS sx,
           5 * (c0 * c0 + c1 * c1 + c2 * c2 + c3 * c3 + c4 * c4)
             - (c0 + c1 + c2 + c3 + c4) * (c0 + c1 + c2 + c3 + c4) AS dx
    FROM s
)
SELECT beat, [c0, c1, c2, c3, c4] AS counts FROM s ORDER BY beat
