WITH predictions AS (
    SELECT DISTINCT span_id, trace_id, response,
           vs[list_position(ks, 'review')] AS asked,
           CASE WHEN is_json AND json_type(asked) = 'VARCHAR' THEN asked ->> '$' END AS review
    FROM trace_spans LEFT JOIN reply_objects ON raw = request
    WHERE span_type = 'chain' AND parent_span_id IS NULL AND response IS NOT NULL
), last_calls AS (
    SELECT trace_id, model_name, prompt_version FROM trace_spans WHERE span_type = 'llm'
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY started_at DESC, span_id DESC) = 1
), examples AS (
    SELECT * FROM golden_reviews QUALIFY example_id = max(example_id) OVER (PARTITION BY review)
), cases AS (
    SELECT * FROM predictions LEFT JOIN last_calls USING (trace_id)
    LEFT JOIN examples USING (review) JOIN strict_replies ON raw = response
), judged AS (
    SELECT model_name, prompt_version, 'schema_compliance' AS judge, defect IS NULL AS passed
    FROM cases
    UNION ALL
    SELECT model_name, prompt_version, 'sentiment_correctness', sentiment = expected_sentiment
    FROM cases WHERE example_id IS NOT NULL
    UNION ALL
    SELECT model_name, prompt_version, 'topics_relevance',
           list_count(topics) > 0 AND list_has_all(expected_topics, list_distinct(topics))
    FROM cases WHERE example_id IS NOT NULL
)
SELECT model_name, prompt_version, judge, count(*) AS n_scored,
       count(*) FILTER (passed) / count(*) AS pass_rate
FROM judged GROUP BY ALL
