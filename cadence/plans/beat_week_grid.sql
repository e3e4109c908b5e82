WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (
    SELECT lpad(beat, 4, '0') AS beat, CAST(date_trunc('week', try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week_start
    FROM cur WHERE beat IS NOT NULL
),
c AS (SELECT beat, week_start, count(*) AS n FROM t WHERE week_start IS NOT NULL GROUP BY 1, 2),
g AS (
    SELECT beat, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM c GROUP BY beat
)
SELECT g.beat, g.week_start, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (beat, week_start)
ORDER BY 1, 2
