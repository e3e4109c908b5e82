WITH d AS (SELECT DISTINCT id, updated_on, arrest, iucr FROM incident_reports),
g AS (
    SELECT id, count(*) AS versions, min(updated_on) AS first_updated_on, max(updated_on) AS last_updated_on
    FROM d GROUP BY id HAVING count(*) >= 2
),
f AS (SELECT id, arrest, iucr FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on) = 1),
l AS (SELECT id, arrest, iucr FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
SELECT g.id, g.versions, g.first_updated_on, g.last_updated_on,
       f.arrest IS DISTINCT FROM l.arrest AS arrest_changed,
       f.iucr IS DISTINCT FROM l.iucr AS iucr_changed
FROM g JOIN f USING (id) JOIN l USING (id)
ORDER BY g.id
