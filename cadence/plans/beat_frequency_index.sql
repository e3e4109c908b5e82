WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
c AS (SELECT lpad(beat, 4, '0') AS beat, count(*) AS n FROM cur WHERE beat IS NOT NULL GROUP BY 1)
SELECT beat, n, CAST(row_number() OVER (ORDER BY n DESC, beat) - 1 AS INTEGER) AS beat_index
FROM c ORDER BY beat_index
