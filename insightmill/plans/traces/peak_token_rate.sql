WITH loads AS (
    SELECT model_name, call_date, error_code,
           count(*) OVER last_minute AS calls, sum(call_tokens) OVER last_minute AS tokens
    FROM traced_calls WHERE model_name IS NOT NULL
    WINDOW last_minute AS (PARTITION BY model_name ORDER BY epoch_us(started_at)
                           RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
)
SELECT model_name, call_date, max(calls) AS peak_calls, max(tokens)::BIGINT AS peak_tokens,
       count(*) FILTER (error_code = 'rate_limited') AS rate_limited
FROM loads GROUP BY model_name, call_date
