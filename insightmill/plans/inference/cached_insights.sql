WITH reusable AS (
    SELECT review, insight AS stored_reply FROM review_insights, extractor_aliases
    WHERE prompt_version = production AND insight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review ORDER BY processed_at DESC, review_id DESC) = 1
)
SELECT review_id,
       CASE WHEN review IS NULL THEN 'none' WHEN stored_reply IS NULL THEN 'model'
            ELSE 'cache' END AS origin,
       coalesce(stored_reply, answer) AS insight
FROM (SELECT * FROM newest_reviews, extractor_aliases)
LEFT JOIN reusable USING (review)
LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
