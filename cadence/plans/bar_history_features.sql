WITH bars AS (
    SELECT * EXCLUDE (time_stamp, profit),
           try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS ts,
           CAST(try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           CAST(ceil(bar_num / 10.0) AS BIGINT) AS period,
           CASE WHEN regexp_full_match(profit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
                THEN TRY_CAST(trim(profit) AS DOUBLE) END AS profit
    FROM trade_bars
    QUALIFY row_number() OVER (PARTITION BY trade_id, bar_num) = 1
),
per AS (
    SELECT DISTINCT trade_id, period AS p FROM bars WHERE period >= 2
),
wavg AS (
    SELECT per.trade_id, per.p AS period,
           CASE WHEN count(h.profit) > 0 THEN
               sum(CASE WHEN h.profit IS NOT NULL THEN pow(0.95, 10 * (per.p - 1) - h.bar_num) * h.profit END)
               / sum(pow(0.95, 10 * (per.p - 1) - h.bar_num)) END AS weighted_avg
    FROM per LEFT JOIN bars h ON h.trade_id = per.trade_id AND h.period < per.p
    GROUP BY 1, 2
),
tails AS (
    SELECT per.trade_id, per.p AS period, t1.profit AS lag1, t2.profit AS lag2, t3.profit AS lag3
    FROM per
    LEFT JOIN bars t1 ON t1.trade_id = per.trade_id AND t1.bar_num = 10 * (per.p - 1) - 2
    LEFT JOIN bars t2 ON t2.trade_id = per.trade_id AND t2.bar_num = 10 * (per.p - 1) - 1
    LEFT JOIN bars t3 ON t3.trade_id = per.trade_id AND t3.bar_num = 10 * (per.p - 1)
),
feat AS (
    SELECT b.trade_id, b.bar_num, b.ts, b.date, b.period, b.profit, b.direction,
           w.weighted_avg, t.lag1, t.lag2, t.lag3, COLUMNS('val[0-9]+')
    FROM bars b
    JOIN wavg w ON w.trade_id = b.trade_id AND w.period = b.period
    JOIN tails t ON t.trade_id = b.trade_id AND t.period = b.period
    WHERE b.period >= 2
),
rows AS (
    SELECT * FROM feat
    WHERE profit IS NOT NULL AND date IS NOT NULL AND weighted_avg IS NOT NULL
      AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag3 IS NOT NULL
      AND NOT isnan(weighted_avg) AND NOT isnan(lag1) AND NOT isnan(lag2) AND NOT isnan(lag3)
      AND NOT isnan(profit)
      AND COLUMNS('val[0-9]+') IS NOT NULL
      AND NOT isnan(COLUMNS('val[0-9]+'))
)
SELECT * FROM rows ORDER BY trade_id, bar_num
