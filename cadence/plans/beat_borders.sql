WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
k AS (
    SELECT floor(x_coordinate / 500) AS cx, floor(y_coordinate / 500) AS cy,
           CASE WHEN length(beat) < 4 THEN lpad(beat, 4, '0') ELSE beat END AS beat, count(*) AS n
    FROM cur WHERE beat IS NOT NULL AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
    GROUP BY 1, 2, 3
),
o AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY cx, cy ORDER BY n DESC, beat) = 1),
s AS (
    SELECT least(a.beat, b.beat) AS beat_a, greatest(a.beat, b.beat) AS beat_b, count(*) AS sides
    FROM o a JOIN o b ON (b.cx = a.cx + 1 AND b.cy = a.cy) OR (b.cx = a.cx AND b.cy = a.cy + 1)
    WHERE a.beat <> b.beat
    GROUP BY 1, 2
),
p AS (SELECT lpad(beat_a, 4, '0') AS a, lpad(beat_b, 4, '0') AS b FROM beat_adjacency),
l AS (SELECT DISTINCT least(a, b) AS beat_a, greatest(a, b) AS beat_b FROM p WHERE a <> b)
SELECT beat_a, beat_b, coalesce(sides, 0)::BIGINT AS sides, l.beat_a IS NOT NULL AS listed
FROM s FULL JOIN l USING (beat_a, beat_b)
