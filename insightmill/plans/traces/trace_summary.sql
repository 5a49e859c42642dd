WITH roots AS (
    SELECT * FROM trace_spans WHERE parent_span_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY span_id) = 1
), totals AS (
    SELECT trace_id, count(*) AS span_count, count(*) FILTER (span_type = 'llm') AS calls,
           coalesce(sum(input_tokens) FILTER (span_type = 'llm'), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens) FILTER (span_type = 'llm'), 0)::BIGINT AS output_tokens
    FROM (SELECT DISTINCT * FROM trace_spans) GROUP BY trace_id
)
SELECT trace_id, request, response, latency_ms, error_code, sha256(request) AS request_hash,
       coalesce(span_type = 'chain' AND request IS NOT NULL, false) AS pairable,
       span_count, calls, t.input_tokens, t.output_tokens
FROM totals t LEFT JOIN roots USING (trace_id)
