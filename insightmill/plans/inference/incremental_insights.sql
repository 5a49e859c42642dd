SELECT review_id, franchiseid, review_date, review, answer AS insight, production AS prompt_version
FROM (SELECT * FROM newest_reviews, extractor_aliases)
LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
WHERE review_id NOT IN (SELECT review_id FROM review_insights)
