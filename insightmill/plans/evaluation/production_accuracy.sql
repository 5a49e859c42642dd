WITH answers AS (
    SELECT 'shipped' AS side, prompt_version, expected_sentiment, insight AS reply
    FROM golden_reviews JOIN review_insights USING (review)
    WHERE insight IS NOT NULL AND prompt_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY example_id, prompt_version ORDER BY processed_at DESC, review_id DESC) = 1
    UNION ALL
    SELECT 'evaluated', prompt_version, expected_sentiment, reply
    FROM golden_reviews JOIN eval_outputs USING (example_id) JOIN eval_runs USING (run_id)
    WHERE reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY example_id, prompt_version ORDER BY output_id DESC) = 1
), marked AS (
    SELECT side, prompt_version, if(sentiment = expected_sentiment, 1, 0) AS hit
    FROM answers JOIN tolerant_replies ON raw = reply WHERE expected_sentiment IS NOT NULL
)
SELECT prompt_version,
       count(*) FILTER (side = 'shipped') AS shipped,
       avg(hit) FILTER (side = 'shipped') AS shipped_accuracy,
       count(*) FILTER (side = 'evaluated') AS evaluated,
       avg(hit) FILTER (side = 'evaluated') AS evaluated_accuracy
FROM marked GROUP BY prompt_version
