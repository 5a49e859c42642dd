SELECT run_id, expected_sentiment AS expected, sentiment AS predicted, count(*) AS cnt,
       cnt / sum(cnt) OVER (PARTITION BY run_id, expected) AS share_of_expected,
       cnt / sum(cnt) OVER (PARTITION BY run_id, predicted) AS share_of_predicted
FROM eval_outputs JOIN golden_reviews USING (example_id) JOIN strict_replies ON raw = reply
GROUP BY 1, 2, 3
