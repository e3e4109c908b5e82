WITH bars AS (
    SELECT DISTINCT ON (trade_id, bar_num) try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S')::DATE AS date,
        try_cast(profit AS DOUBLE) AS profit, COLUMNS('^val\d+$')
    FROM trade_bars
), long AS (
    SELECT date, profit, feature, value::DOUBLE AS value
    FROM (UNPIVOT bars ON COLUMNS('^val\d+$') INTO NAME feature VALUE value)
    WHERE date IS NOT NULL AND isfinite(value::DOUBLE)
), folds AS (
    SELECT (DATE '2008-07-01' + to_months(6 * i::INT))::DATE AS fold_start FROM range(15) r(i)
), tagged AS (
    SELECT fold_start, feature, value, profit, date < fold_start AS train
    FROM folds JOIN long ON date >= fold_start - INTERVAL 6 MONTH AND date < fold_start + INTERVAL 1 MONTH
), steps AS (
    SELECT fold_start, feature,
        count(*) FILTER (WHERE train) OVER upto / nullif(count(*) FILTER (WHERE train) OVER everything, 0)
        - count(*) FILTER (WHERE NOT train) OVER upto / nullif(count(*) FILTER (WHERE NOT train) OVER everything, 0) AS apart
    FROM tagged
    WINDOW upto AS (PARTITION BY fold_start, feature ORDER BY value), everything AS (PARTITION BY fold_start, feature)
), shifts AS (
    SELECT fold_start, feature, max(abs(apart)) AS shift FROM steps GROUP BY ALL
), links AS (
    SELECT fold_start, feature, train, count(*) AS n,
        CASE WHEN min(value) FILTER (WHERE profit IS NOT NULL) < max(value) FILTER (WHERE profit IS NOT NULL) AND min(profit) < max(profit)
            THEN corr(value, profit) END AS r
    FROM tagged GROUP BY ALL
), features AS (
    SELECT 'val' || i AS feature FROM range(12, 79) r(i)
)
SELECT f.fold_start, g.feature, coalesce(a.n, 0) AS n_train, coalesce(b.n, 0) AS n_test,
    round(s.shift, 6) AS shift, round(a.r, 6) AS train_r, round(b.r, 6) AS test_r
FROM folds f CROSS JOIN features g
LEFT JOIN links a ON a.fold_start = f.fold_start AND a.feature = g.feature AND a.train
LEFT JOIN links b ON b.fold_start = f.fold_start AND b.feature = g.feature AND NOT b.train
LEFT JOIN shifts s ON s.fold_start = f.fold_start AND s.feature = g.feature
ORDER BY 1, 2
