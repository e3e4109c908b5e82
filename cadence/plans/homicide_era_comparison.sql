WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
e AS (
    SELECT CASE WHEN year BETWEEN 2006 AND 2010 THEN '2006-2010'
                WHEN year BETWEEN 2015 AND 2019 THEN '2015-2019' END AS era,
           year
    FROM cur WHERE starts_with(iucr, '01')
)
SELECT era, CAST(year AS INTEGER) AS year, count(*) AS n
FROM e WHERE era IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
