WITH e AS (
    SELECT DISTINCT least(lpad(beat_a, 4, '0'), lpad(beat_b, 4, '0')) AS beat_a,
                    greatest(lpad(beat_a, 4, '0'), lpad(beat_b, 4, '0')) AS beat_b
    FROM beat_adjacency
    WHERE lpad(beat_a, 4, '0') <> lpad(beat_b, 4, '0')
)
SELECT beat_a, beat_b FROM e ORDER BY 1, 2
