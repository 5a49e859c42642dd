WITH grouped AS (
    SELECT call_date, model_name, prompt_version, count(*) AS calls, count(error_code) AS failed,
           coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
           list(latency_ms ORDER BY latency_ms)
               FILTER (error_code IS NULL AND latency_ms IS NOT NULL) AS latencies
    FROM traced_calls GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (latencies), list_avg(latencies) AS mean_latency_ms,
       latencies[(95 * len(latencies) + 99) // 100] AS p95_latency_ms
FROM grouped
