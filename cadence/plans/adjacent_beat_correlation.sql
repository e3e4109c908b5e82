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
),
e AS (
    SELECT DISTINCT least(lpad(beat_a, 4, '0'), lpad(beat_b, 4, '0')) AS beat_a,
                    greatest(lpad(beat_a, 4, '0'), lpad(beat_b, 4, '0')) AS beat_b
    FROM beat_adjacency
    WHERE lpad(beat_a, 4, '0') <> lpad(beat_b, 4, '0')
),
p AS (
    SELECT e.beat_a, e.beat_b, round(CASE WHEN a.dx > 0 AND b.dx > 0 THEN
        CAST(5 * (a.c0 * b.c0 + a.c1 * b.c1 + a.c2 * b.c2 + a.c3 * b.c3 + a.c4 * b.c4) - a.sx * b.sx AS DOUBLE)
        / sqrt(CAST(a.dx AS DOUBLE) * CAST(b.dx AS DOUBLE)) END, 6) AS r
    FROM e JOIN m a ON a.beat = e.beat_a JOIN m b ON b.beat = e.beat_b
)
SELECT * FROM p WHERE r IS NOT NULL
ORDER BY r DESC, beat_a, beat_b
LIMIT 1
