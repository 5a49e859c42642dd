WITH stages AS (
    SELECT 'production' AS stage, 'eval_v1' AS run_name, production AS used FROM extractor_aliases
    UNION ALL SELECT 'staging', 'eval_v2', staging FROM extractor_aliases
)
SELECT stage, 'sentiment_correctness' AS label, used AS prompt_version,
       count(*) FILTER (verdict = 'pass') AS cnt, count(verdict) AS total
FROM stages s LEFT JOIN dry_run_verdicts v ON v.run_name = s.run_name
    AND judge = 'sentiment_correctness'
GROUP BY stage, used
UNION ALL
SELECT 'report', answered_sentiment, production, count(*), (SELECT count(*) FROM reviews)
FROM (SELECT * FROM reviews, extractor_aliases)
LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
GROUP BY answered_sentiment, production
