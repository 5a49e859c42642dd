-- The strict reading of every reply text, and its first departure from the required shape.
WITH typed AS (
    SELECT raw, is_json, coalesce(is_json AND has_object, false) AS readable,
           CASE WHEN readable AND json_type(sentiment_json) = 'VARCHAR'
                THEN sentiment_json ->> '$' END AS sentiment,
           CASE WHEN readable AND json_type(topics_json) = 'ARRAY'
                THEN [CASE WHEN json_type(t) = 'VARCHAR' THEN t ->> '$' END
                      FOR t IN json_extract(topics_json, '$[*]')] END AS topics,
           CASE WHEN readable AND json_type(has_feedback_json) = 'BOOLEAN'
                THEN has_feedback_json = 'true' END AS has_feedback,
           CASE WHEN readable AND json_type(summary_json) = 'VARCHAR'
                THEN summary_json ->> '$' END AS summary
    FROM reply_objects
)
SELECT *,
       CASE WHEN NOT readable THEN 'not_json'
            WHEN sentiment IS NULL OR sentiment NOT IN ('positive', 'negative', 'neutral')
                THEN 'bad_sentiment'
            WHEN topics IS NULL OR list_count(topics) < len(topics) THEN 'bad_topics'
            WHEN has_feedback IS NULL OR summary IS NULL THEN 'bad_feedback' END AS defect
FROM typed
