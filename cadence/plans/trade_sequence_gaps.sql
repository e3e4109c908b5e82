WITH p AS (SELECT DISTINCT trade_id, bar_num FROM trade_bars WHERE bar_num IS NOT NULL),
t AS (SELECT trade_id, max(bar_num) AS top FROM p GROUP BY 1 HAVING max(bar_num) >= 1),
c AS (SELECT trade_id, unnest(range(1, top + 1)) AS bar_num FROM t)
SELECT trade_id, CAST(bar_num AS INTEGER) AS missing_bar
FROM c ANTI JOIN p USING (trade_id, bar_num)
ORDER BY 1, 2
