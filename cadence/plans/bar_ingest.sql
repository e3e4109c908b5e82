WITH bars AS (
    SELECT * EXCLUDE (time_stamp, profit),
           try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS ts,
           CAST(try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           CAST(ceil(bar_num / 10.0) AS BIGINT) AS period,
           CASE WHEN regexp_full_match(profit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
                THEN TRY_CAST(trim(profit) AS DOUBLE) END AS profit
    FROM trade_bars
    QUALIFY row_number() OVER (PARTITION BY trade_id, bar_num) = 1
)
SELECT trade_id, bar_num, ts, date, period, profit, direction, COLUMNS('val[0-9]+') FROM bars
ORDER BY trade_id, bar_num
