WITH outcomes AS (
    SELECT *, CASE WHEN review IS NULL OR prompt_version = production THEN 'kept'
                   WHEN answer IS NULL THEN 'failed' ELSE 'updated' END AS outcome
    FROM (SELECT * FROM newest_insights, extractor_aliases)
    LEFT JOIN dry_runs ON sent_review = review AND sent_version = production
)
SELECT review_id, if(outcome = 'updated', answer, insight) AS insight,
       if(outcome = 'updated', production, prompt_version) AS prompt_version, outcome
FROM outcomes
