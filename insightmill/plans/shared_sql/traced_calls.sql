-- Every attempt to call a model, once.
SELECT DISTINCT *, started_at::DATE AS call_date,
       coalesce(input_tokens, 0) + coalesce(output_tokens, 0) AS call_tokens
FROM trace_spans WHERE span_type = 'llm'
