-- Counts and pass rate per run and judge.
SELECT run_id, judge, count(*) AS n_total, count(verdict) AS n_scored,
       count(*) FILTER (verdict = 'pass') AS n_passed,
       coalesce(n_passed / nullif(n_scored, 0), 0) AS pass_rate
FROM final_verdicts GROUP BY run_id, judge
