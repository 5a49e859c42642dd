SELECT review_id, franchiseid, answer AS insight
FROM newest_reviews JOIN dry_runs ON sent_review = review
JOIN extractor_aliases ON sent_version = production
WHERE answered_sentiment = 'negative'
