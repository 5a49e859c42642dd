SELECT new_id AS review_id, franchiseid, review_date, review, answer AS insight,
       production AS prompt_version
FROM (SELECT * FROM reviews, extractor_aliases)
LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
