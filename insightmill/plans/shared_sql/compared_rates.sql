-- Each candidate run beside its baseline, for every judge.
WITH wanted AS (SELECT * FROM eval_runs, judges WHERE baseline_run_id IS NOT NULL)
SELECT w.run_id, w.judge, baseline_run_id,
       coalesce(b.n_scored, 0) AS base_scored, coalesce(c.n_scored, 0) AS candidate_scored,
       coalesce(b.pass_rate, 0) AS base_rate, coalesce(c.pass_rate, 0) AS candidate_rate
FROM wanted w
LEFT JOIN run_rates b ON b.run_id = baseline_run_id AND b.judge = w.judge
LEFT JOIN run_rates c ON c.run_id = w.run_id AND c.judge = w.judge
