WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
c AS (
    SELECT CAST(year AS INTEGER) AS year, CASE
        WHEN starts_with(iucr, '01') THEN 'HOMICIDE'
        WHEN starts_with(iucr, '02') THEN 'CRIMINAL SEXUAL ASSAULT'
        WHEN starts_with(iucr, '03') THEN 'ROBBERY'
        WHEN starts_with(iucr, '04') THEN 'BATTERY'
        WHEN starts_with(iucr, '05') THEN 'ASSAULT'
        WHEN iucr IN ('1010', '1025') THEN 'ARSON'
        ELSE 'NON-VIOLENT'
    END AS violent_class, count(*) AS n,
           count(*) FILTER (WHERE arrest = 'true') AS arrests
    FROM cur WHERE year IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, violent_class, n, arrests, arrests / CAST(n AS DOUBLE) AS arrest_rate
FROM c ORDER BY 1, 2
