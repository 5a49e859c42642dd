SELECT time_bucket(INTERVAL 5 MINUTES, started_at) - to_minutes(back) AS window_start, model_name,
       count(*) AS calls, count(error_code) / count(*) AS error_rate,
       sum(call_tokens)::BIGINT AS tokens, max(latency_ms) AS max_latency_ms
FROM traced_calls, (VALUES (0), (5)) offsets(back) GROUP BY 1, 2
