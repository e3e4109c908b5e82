WITH t AS (SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM incident_reports),
tot AS (SELECT count(*) AS rows FROM incident_reports),
dr AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM incident_reports)),
di AS (SELECT count(DISTINCT id) AS k FROM incident_reports),
c AS (
    SELECT 0 AS o, 'date_unparsable' AS "check", count(*) FILTER (WHERE ts IS NULL) AS n FROM t
    UNION ALL SELECT 1, 'beat_missing', count(*) FILTER (WHERE beat IS NULL) FROM t
    UNION ALL SELECT 2, 'beat_unpadded', count(*) FILTER (WHERE regexp_full_match(beat, '[0-9]{1,3}')) FROM t
    UNION ALL SELECT 3, 'beat_invalid', count(*) FILTER (WHERE beat IS NOT NULL AND NOT regexp_full_match(beat, '[0-9]{1,4}')) FROM t
    UNION ALL SELECT 4, 'iucr_missing', count(*) FILTER (WHERE iucr IS NULL) FROM t
    UNION ALL SELECT 5, 'block_missing', count(*) FILTER (WHERE block IS NULL) FROM t
    UNION ALL SELECT 6, 'arrest_not_boolean', count(*) FILTER (WHERE arrest IS NULL OR arrest NOT IN ('true', 'false')) FROM t
    UNION ALL SELECT 7, 'year_missing', count(*) FILTER (WHERE year IS NULL) FROM t
    UNION ALL SELECT 8, 'year_mismatch', count(*) FILTER (WHERE year IS NOT NULL AND ts IS NOT NULL AND year <> year(ts)) FROM t
    UNION ALL SELECT 9, 'coordinates_missing', count(*) FILTER (WHERE x_coordinate IS NULL OR y_coordinate IS NULL) FROM t
    UNION ALL SELECT 10, 'exact_repeat', (SELECT rows FROM tot) - (SELECT k FROM dr)
    UNION ALL SELECT 11, 'superseded_version', (SELECT k FROM dr) - (SELECT k FROM di)
)
SELECT "check", CAST(n AS BIGINT) AS n, n / CAST((SELECT rows FROM tot) AS DOUBLE) AS share
FROM c ORDER BY o
