WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
t AS (SELECT try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts, CASE
        WHEN starts_with(iucr, '01') THEN 'HOMICIDE'
        WHEN starts_with(iucr, '02') THEN 'CRIMINAL SEXUAL ASSAULT'
        WHEN starts_with(iucr, '03') THEN 'ROBBERY'
        WHEN starts_with(iucr, '04') THEN 'BATTERY'
        WHEN starts_with(iucr, '05') THEN 'ASSAULT'
        WHEN iucr IN ('1010', '1025') THEN 'ARSON'
        ELSE 'NON-VIOLENT'
    END AS violent_class FROM cur),
c AS (
    SELECT violent_class, year(ts) AS y, month(ts) AS m, count(*) AS n
    FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT violent_class, CAST(m AS INTEGER) AS month, avg(n) AS avg_n
FROM c GROUP BY 1, 2 ORDER BY 1, 2
