SELECT c.run_id, b.prompt_version AS base_version, c.prompt_version AS candidate_version,
       (count(*) FILTER (base_scored * candidate_scored > 0 AND candidate_rate > base_rate))::INT
           AS better,
       (count(*) FILTER (base_scored * candidate_scored > 0 AND candidate_rate < base_rate))::INT
           AS worse,
       CASE WHEN base_version = candidate_version THEN 'same_version'
            WHEN bool_or(base_scored * candidate_scored = 0) THEN 'unscored'
            WHEN worse = 0 AND better >= 1 THEN 'promote' ELSE 'keep' END AS decision
FROM eval_runs c JOIN eval_runs b ON b.run_id = c.baseline_run_id
LEFT JOIN compared_rates r ON r.run_id = c.run_id
GROUP BY 1, 2, 3
