WITH scored AS (
    SELECT run_id, example_id, judge, verdict = 'pass' AS passed FROM final_verdicts
    WHERE verdict IS NOT NULL
      AND output_id IN (SELECT max(output_id) FROM eval_outputs GROUP BY run_id, example_id)
), wanted AS (SELECT * FROM eval_runs, judges WHERE baseline_run_id IS NOT NULL)
SELECT w.run_id, w.judge, count(b.passed) AS pairs,
       count(*) FILTER (c.passed AND NOT b.passed) AS improved,
       count(*) FILTER (b.passed AND NOT c.passed) AS regressed,
       (improved - regressed) / nullif(pairs, 0) AS gain,
       pow(improved - regressed, 2) / nullif(improved + regressed, 0) AS chi2,
       coalesce(chi2 > 3.841459, false) AS significant
FROM wanted w
LEFT JOIN scored c ON c.run_id = w.run_id AND c.judge = w.judge
LEFT JOIN scored b ON b.run_id = baseline_run_id AND b.judge = w.judge
    AND b.example_id = c.example_id
GROUP BY 1, 2
