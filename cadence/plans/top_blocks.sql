WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
)
SELECT substr(block, 1, 5) AS block_code, count(*) AS n
FROM cur
WHERE year IN (2017, 2018, 2019) AND block IS NOT NULL
GROUP BY 1
ORDER BY n DESC, block_code
LIMIT 10
