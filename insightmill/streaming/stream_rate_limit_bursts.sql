WITH refused AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY model_name ORDER BY started_at)
                           + INTERVAL 60 SECONDS AS opens
    FROM traced_calls WHERE error_code = 'rate_limited'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY model_name ORDER BY started_at) AS burst_no
    FROM refused
)
SELECT model_name, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS calls,
       count(DISTINCT trace_id) AS traces
FROM numbered GROUP BY model_name, burst_no
