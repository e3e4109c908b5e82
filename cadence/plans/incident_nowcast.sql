WITH reports AS (
    SELECT id, updated_on, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM incident_reports
), known AS (
    SELECT date_trunc('month', arg_max_null(ts, updated_on))::DATE AS m, date_trunc('month', min(updated_on))::DATE AS seen
    FROM reports WHERE updated_on < TIMESTAMP '2020-01-01' GROUP BY id
), final AS (
    SELECT date_trunc('month', arg_max_null(ts, updated_on))::DATE AS m FROM reports GROUP BY id
), delayed AS (
    SELECT m, greatest(datediff('month', m, seen), 0) AS lag FROM known WHERE m IS NOT NULL
), factors AS (
    SELECT k, count(*) FILTER (WHERE lag <= k + 1) AS later, count(*) FILTER (WHERE lag <= k) AS earlier
    FROM range(24) r(k) LEFT JOIN delayed ON m + to_months(k::INT + 1) <= DATE '2019-12-01'
    GROUP BY k
), months AS (
    SELECT (DATE '2018-01-01' + to_months(i::INT))::DATE AS month, 23 - i AS age FROM range(24) r(i)
)
SELECT month,
    (SELECT count(*) FROM delayed WHERE m = month) AS known_n,
    (SELECT count(*) FROM delayed WHERE m = month)
        * (SELECT product(CASE WHEN earlier = 0 THEN 1 ELSE later / earlier END) FROM factors WHERE k >= age) AS nowcast_n,
    (SELECT count(*) FROM final WHERE m = month) AS final_n
FROM months ORDER BY month
