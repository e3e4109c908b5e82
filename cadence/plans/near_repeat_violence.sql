WITH cur AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
v AS (
    SELECT id, x_coordinate AS x, y_coordinate AS y, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts,
           CASE WHEN iucr LIKE '01%' THEN 'HOMICIDE' WHEN iucr LIKE '02%' THEN 'CRIMINAL SEXUAL ASSAULT'
                WHEN iucr LIKE '03%' THEN 'ROBBERY' WHEN iucr LIKE '04%' THEN 'BATTERY'
                WHEN iucr LIKE '05%' THEN 'ASSAULT' WHEN iucr IN ('1010', '1025') THEN 'ARSON' END AS kind
    FROM cur
),
e AS (SELECT * FROM v WHERE kind IS NOT NULL AND ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
f AS (
    SELECT a.kind, a.id, count(*) AS n
    FROM e a JOIN e b ON a.kind = b.kind AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 336 HOURS
         AND (a.x - b.x)::BIGINT * (a.x - b.x) + (a.y - b.y)::BIGINT * (a.y - b.y) <= 1000000
    GROUP BY 1, 2
),
p AS (SELECT kind, count(*) AS n_followed, sum(n) AS n_pairs FROM f GROUP BY 1),
c AS (SELECT kind, count(*) AS n FROM e GROUP BY 1)
SELECT kind AS violent_class, n, coalesce(n_followed, 0)::BIGINT AS n_followed, coalesce(n_pairs, 0)::BIGINT AS n_pairs,
       coalesce(n_followed, 0) / n AS followed_share
FROM c LEFT JOIN p USING (kind)
