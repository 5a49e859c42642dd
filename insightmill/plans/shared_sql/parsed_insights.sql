-- Every stored insight with its tolerantly read fields.
SELECT i.*, sentiment, topics, has_feedback, summary,
       coalesce(sentiment IN ('positive', 'negative', 'neutral'), false) AS is_valid
FROM review_insights i LEFT JOIN tolerant_replies ON raw = insight
