WITH answers AS (
    SELECT span_id, length(request) AS n,
           '{"sentiment":"'
           || CASE WHEN contains(request, 'stale')
                     OR contains(request, '# Example') AND contains(request, 'rude') THEN 'negative'
                   WHEN contains(request, 'fresh') THEN 'positive' ELSE 'neutral' END
           || '","topics":["product_quality"],"actionable_feedback":{"has_feedback":true,"summary":"'
           || n || '"}}' AS whole
    FROM traced_calls
)
SELECT span_id,
       CASE WHEN n <= 2000 THEN whole WHEN n <= 3000 THEN whole[:20] END AS reply,
       CASE WHEN n IS NULL THEN 0 WHEN n > 3000 THEN 3 WHEN n % 7 = 0 THEN 2 ELSE 1 END AS attempts,
       coalesce(n > 3000, false) AS failed
FROM answers
