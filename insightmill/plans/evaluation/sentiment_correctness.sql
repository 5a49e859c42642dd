SELECT output_id, run_id, sentiment AS predicted, expected_sentiment AS expected,
       CASE WHEN predicted = expected THEN 'pass' WHEN reply IS NOT NULL THEN 'fail' END AS verdict
FROM eval_outputs LEFT JOIN golden_reviews USING (example_id)
LEFT JOIN strict_replies ON raw = reply
