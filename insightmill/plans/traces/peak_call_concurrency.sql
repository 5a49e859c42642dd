WITH timed AS (
    SELECT span_id, model_name, call_date, started_at, epoch_us(started_at)::HUGEINT AS begins,
           begins + 1000 * latency_ms::HUGEINT AS ends
    FROM traced_calls WHERE latency_ms > 0
), loads AS (
    SELECT a.span_id, a.model_name, a.call_date, a.started_at, count(*) AS in_flight
    FROM timed a JOIN timed b
        ON a.model_name = b.model_name AND b.begins <= a.begins AND a.begins < b.ends
    GROUP BY ALL
)
SELECT model_name, call_date, count(*) AS calls, max(in_flight) AS peak_in_flight,
       first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM loads GROUP BY model_name, call_date
