-- The tolerant reading of every reply text: each field has its last value, if that fits its type.
SELECT raw,
       sentiment_json ->> '$' AS sentiment,
       CASE WHEN json_type(topics_json) = 'ARRAY' THEN topics_json ->> '$[*]' END AS topics,
       CASE WHEN json_type(has_feedback_json) = 'BOOLEAN'
            THEN (has_feedback_json ->> '$') = 'true' END AS has_feedback,
       summary_json ->> '$' AS summary
FROM reply_objects
