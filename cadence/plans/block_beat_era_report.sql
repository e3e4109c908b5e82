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
tb AS (
    SELECT substr(block, 1, 5) AS block_code, count(*) AS n
    FROM cur WHERE year IN (2017, 2018, 2019) AND block IS NOT NULL
    GROUP BY 1 ORDER BY n DESC, block_code LIMIT 10
),
p AS (
    SELECT a.beat AS beat_a, b.beat AS beat_b, round(CASE WHEN a.dx > 0 AND b.dx > 0 THEN
        CAST(5 * (a.c0 * b.c0 + a.c1 * b.c1 + a.c2 * b.c2 + a.c3 * b.c3 + a.c4 * b.c4) - a.sx * b.sx AS DOUBLE)
        / sqrt(CAST(a.dx AS DOUBLE) * CAST(b.dx AS DOUBLE)) END, 6) AS r
    FROM m a JOIN m b ON a.beat < b.beat
),
bc AS (SELECT * FROM p WHERE r IS NOT NULL ORDER BY abs(r) DESC, beat_a, beat_b LIMIT 20),
er AS (
    SELECT era, year, count(*) AS n FROM (
        SELECT CASE WHEN year BETWEEN 2006 AND 2010 THEN '2006-2010'
                    WHEN year BETWEEN 2015 AND 2019 THEN '2015-2019' END AS era, year
        FROM cur WHERE starts_with(iucr, '01')) x
    WHERE era IS NOT NULL GROUP BY 1, 2
)
SELECT 'top_blocks' AS section, CAST(row_number() OVER (ORDER BY n DESC, block_code) AS INTEGER) AS rank,
       block_code AS label, CAST(n AS DOUBLE) AS value FROM tb
UNION ALL
SELECT 'beat_correlations', CAST(row_number() OVER (ORDER BY abs(r) DESC, beat_a, beat_b) AS INTEGER),
       beat_a || '-' || beat_b, r FROM bc
UNION ALL
SELECT 'eras', CAST(row_number() OVER (ORDER BY era, year) AS INTEGER), era || ' ' || CAST(year AS VARCHAR),
       CAST(n AS DOUBLE) FROM er
