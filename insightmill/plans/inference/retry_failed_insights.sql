WITH outcomes AS (
    SELECT *, CASE WHEN review IS NULL THEN 'no_input' WHEN answer IS NULL THEN 'call_failed'
                   WHEN answered_sentiment IS NULL THEN 'unreadable' ELSE 'repaired' END AS outcome
    FROM (SELECT * FROM newest_insights, extractor_aliases WHERE NOT is_valid)
    LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
)
SELECT review_id, outcome, if(outcome = 'repaired', answer, insight) AS insight,
       if(outcome = 'repaired', production, prompt_version) AS prompt_version
FROM outcomes
