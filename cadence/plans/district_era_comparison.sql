WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
d AS (SELECT trim(district) AS district, year FROM cur WHERE district IS NOT NULL AND year IS NOT NULL),
c AS (
    SELECT district,
           count(*) FILTER (WHERE year BETWEEN 2006 AND 2010) AS n_early,
           count(*) FILTER (WHERE year BETWEEN 2015 AND 2019) AS n_late
    FROM d
    WHERE year BETWEEN 2006 AND 2010 OR year BETWEEN 2015 AND 2019
    GROUP BY 1
)
SELECT district, n_early, n_late,
       n_early / CAST(5 AS DOUBLE) AS mean_early,
       n_late / CAST(5 AS DOUBLE) AS mean_late,
       CASE WHEN n_early > 0 THEN
           CAST(100 AS DOUBLE) * (n_late / CAST(5 AS DOUBLE) - n_early / CAST(5 AS DOUBLE))
           / (n_early / CAST(5 AS DOUBLE)) END AS change_pct
FROM c ORDER BY district
