WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
c AS (
    SELECT trim(district) AS district, substr(block, 1, 5) AS block_code, count(*) AS n
    FROM cur WHERE district IS NOT NULL AND block IS NOT NULL
    GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, block_code) AS rank FROM c)
SELECT district, CAST(rank AS INTEGER) AS rank, block_code, n
FROM r WHERE rank <= 3 ORDER BY district, rank
