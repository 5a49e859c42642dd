SELECT review_id, prompt, answer AS reply, answered_sentiment AS sentiment,
       CASE WHEN sentiment IS NOT NULL THEN ['product_quality'] END AS topics,
       CASE WHEN sentiment IS NOT NULL THEN true END AS has_feedback,
       CASE WHEN sentiment IS NOT NULL THEN prompt_length::VARCHAR END AS summary,
       CASE WHEN review IS NULL THEN 'no_input' WHEN answer IS NULL THEN 'call_failed'
            WHEN sentiment IS NULL THEN 'bad_json' END AS error_code
FROM newest_reviews LEFT JOIN dry_runs ON sent_review = review AND sent_version = 1
