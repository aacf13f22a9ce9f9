WITH observations AS (
    SELECT DISTINCT event_id, user_id, ts, if(isfinite(value), value, NULL) AS x
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, x NULLS FIRST) AS seq
    FROM observations
)
SELECT user_id, seq, event_id,
    (epoch_us(ts) - epoch_us(lag(ts) OVER visits)) / 1e6 AS gap_seconds,
    lag(x) OVER visits AS prev_value,
    avg(x) OVER last_5 AS value_last_5,
    if(count(x) OVER last_5 > 1, regr_slope(x, seq) OVER last_5, 0) AS value_trend,
    coalesce(stddev_samp(x) OVER last_5, 0) AS value_volatility
FROM numbered
WINDOW visits AS (PARTITION BY user_id ORDER BY seq),
    last_5 AS (visits ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
