WITH trials AS (SELECT * FROM golden_reviews JOIN dry_runs ON sent_review = review)
SELECT prompt_version, count(example_id) - count(answer) AS failed, count(answer) AS scored,
       count(*) FILTER (answered_sentiment = expected_sentiment) AS correct,
       coalesce(correct / nullif(scored, 0), 0) AS accuracy,
       (rank() OVER (ORDER BY accuracy DESC))::INT AS place
FROM numbered_prompts LEFT JOIN trials ON sent_version = prompt_version
WHERE prompt_name = 'insight_extractor' GROUP BY prompt_version
