WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
c AS (
    SELECT CAST(floor(x_coordinate / 1000) AS INTEGER) AS cell_x, CAST(floor(y_coordinate / 1000) AS INTEGER) AS cell_y,
           count(*) FILTER (year BETWEEN 2017 AND 2019 AND (substr(iucr, 1, 2) IN ('01', '02', '03', '04', '05') OR iucr IN ('1010', '1025'))) AS n
    FROM cur WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
    GROUP BY 1, 2
),
t AS (SELECT count(*)::DOUBLE AS k, avg(n) AS m, stddev_pop(n) AS s FROM c),
w AS (
    SELECT a.cell_x, a.cell_y, a.n, count(*) AS w, sum(b.n) AS near_n
    FROM c a JOIN c b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    GROUP BY 1, 2, 3
)
SELECT cell_x, cell_y, n,
       CASE WHEN k > 1 AND s > 0 AND k > w THEN round((near_n - m * w) / (s * sqrt((k * w - w * w) / (k - 1))), 6) END AS z
FROM w, t
