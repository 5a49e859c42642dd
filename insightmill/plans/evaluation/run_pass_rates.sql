SELECT run_id, judge, run_name, prompt_version,
       coalesce(n_total, 0) AS n_total, coalesce(n_scored, 0) AS n_scored,
       coalesce(n_passed, 0) AS n_passed, coalesce(pass_rate, 0) AS pass_rate
FROM (SELECT * FROM eval_runs, judges) LEFT JOIN run_rates USING (run_id, judge)
