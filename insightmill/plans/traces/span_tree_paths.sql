WITH RECURSIVE spans AS (
    SELECT DISTINCT span_id, trace_id, parent_span_id, span_name FROM trace_spans
), descended AS (
    SELECT span_id, trace_id, span_id AS root_span_id, 0 AS depth, span_name AS span_path
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.span_id, s.trace_id, root_span_id, depth + 1, span_path || '/' || span_name
    FROM descended d JOIN spans s ON s.trace_id = d.trace_id AND s.parent_span_id = d.span_id
)
SELECT span_id, trace_id, root_span_id, depth, span_path
FROM spans LEFT JOIN descended USING (span_id, trace_id)
