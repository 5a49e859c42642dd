-- Each field has the last value that fits its type.
WITH fitting AS (
    SELECT raw, sentiment_json,
           [v FOR v, i IN vs IF ks[i] = 'topics'
               AND coalesce(json_type(v), 'NULL') IN ('ARRAY', 'NULL')][1] AS topic_list,
           [v FOR v, i IN vs IF ks[i] = 'actionable_feedback'
               AND coalesce(json_type(v), 'NULL') IN ('OBJECT', 'NULL')][1] AS feedback
    FROM reply_objects
), inner_members AS (
    SELECT *, json_keys(feedback) AS fks, json_extract(feedback, '$.*') AS fvs FROM fitting
)
SELECT review_id, processed_at,
       sentiment_json ->> '$' AS sentiment,
       CASE WHEN json_type(topic_list) = 'ARRAY' THEN topic_list ->> '$[*]' END AS topics,
       ([v FOR v, i IN fvs IF fks[i] = 'has_feedback'
           AND coalesce(json_type(v), 'NULL') IN ('BOOLEAN', 'NULL')][-1] ->> '$') = 'true'
           AS has_feedback,
       [v FOR v, i IN fvs IF fks[i] = 'summary'][-1] ->> '$' AS summary
FROM review_insights LEFT JOIN inner_members ON raw = insight
