-- The rule judges' verdicts on the dry-run extractor, for both aliases and every golden example.
WITH runs AS (
    SELECT 'eval_v1' AS run_name, production AS prompt_version FROM extractor_aliases
    UNION ALL SELECT 'eval_v2', staging FROM extractor_aliases
), cases AS (
    SELECT * FROM runs, golden_reviews, standard_judges
)
SELECT run_name, example_id, judge, prompt_version,
       CASE WHEN answer IS NULL THEN NULL
            WHEN answered_sentiment IS NULL THEN 'fail'
            WHEN judge = 'schema_compliance'
              OR judge = 'sentiment_correctness' AND answered_sentiment = expected_sentiment
              OR judge = 'topics_relevance' AND list_contains(expected_topics, 'product_quality')
                THEN 'pass'
            ELSE 'fail' END AS verdict
FROM cases LEFT JOIN dry_runs ON sent_review = review AND sent_version = prompt_version
