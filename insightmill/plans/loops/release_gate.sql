WITH rates AS (
    SELECT judge,
           avg((verdict = 'pass')::INT) FILTER (run_name = 'eval_v1') AS before,
           avg((verdict = 'pass')::INT) FILTER (run_name = 'eval_v2') AS after
    FROM standard_judges LEFT JOIN dry_run_verdicts USING (judge) GROUP BY judge
)
SELECT judge, coalesce(before, 0) AS production_rate, coalesce(after, 0) AS staging_rate,
       coalesce(production <> staging AND bool_and(after >= before) OVER ()
                AND bool_or(after > before) OVER (), false) AS promoted,
       if(promoted, staging, production) AS version_after
FROM rates, extractor_aliases
