WITH t AS (
    SELECT *,
           profit IS NULL OR profit = '' AS p_missing,
           CASE WHEN regexp_full_match(profit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
                THEN TRY_CAST(trim(profit) AS DOUBLE) END AS p
    FROM trade_bars
),
tot AS (SELECT count(*) AS rows FROM trade_bars),
dr AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM trade_bars)),
gaps AS (
    SELECT coalesce(sum(g), 0) AS k FROM (
        SELECT trade_id, max(bar_num) - count(DISTINCT bar_num) AS g
        FROM trade_bars WHERE bar_num IS NOT NULL GROUP BY 1)
),
complete AS (
    SELECT count(*) AS k FROM trade_bars
    WHERE COLUMNS('val[0-9]+') IS NOT NULL AND NOT isnan(COLUMNS('val[0-9]+'))
),
fm AS (SELECT (SELECT rows FROM tot) - (SELECT k FROM complete) AS k),
c AS (
    SELECT 0 AS o, 'exact_repeat' AS "check", (SELECT rows FROM tot) - (SELECT k FROM dr) AS n
    UNION ALL SELECT 1, 'profit_missing', count(*) FILTER (WHERE p_missing) FROM t
    UNION ALL SELECT 2, 'profit_unparsable', count(*) FILTER (WHERE NOT p_missing AND p IS NULL) FROM t
    UNION ALL SELECT 3, 'profit_zero', count(*) FILTER (WHERE p = 0) FROM t
    UNION ALL SELECT 4, 'time_unparsable', count(*) FILTER (WHERE try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') IS NULL) FROM t
    UNION ALL SELECT 5, 'feature_missing', (SELECT k FROM fm)
    UNION ALL SELECT 6, 'direction_missing', count(*) FILTER (WHERE direction IS NULL) FROM t
    UNION ALL SELECT 7, 'bar_gap', (SELECT k FROM gaps)
)
SELECT "check", CAST(n AS BIGINT) AS n, n / CAST((SELECT rows FROM tot) AS DOUBLE) AS share
FROM c ORDER BY o
