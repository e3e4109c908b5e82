WITH RECURSIVE cur AS (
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
links AS (
    SELECT e.beat_a AS a, e.beat_b AS b
    FROM e JOIN m x ON x.beat = e.beat_a JOIN m y ON y.beat = e.beat_b
    WHERE round(CASE WHEN x.dx > 0 AND y.dx > 0 THEN
        CAST(5 * (x.c0 * y.c0 + x.c1 * y.c1 + x.c2 * y.c2 + x.c3 * y.c3 + x.c4 * y.c4) - x.sx * y.sx AS DOUBLE)
        / sqrt(CAST(x.dx AS DOUBLE) * CAST(y.dx AS DOUBLE)) END, 6) >= 0.9
),
undirected AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, root) AS (
    SELECT beat, beat FROM s
    UNION
    SELECT u.b, r.root FROM reach r JOIN undirected u ON u.a = r.node
)
SELECT node AS beat, min(root) AS region FROM reach GROUP BY 1 ORDER BY 1
