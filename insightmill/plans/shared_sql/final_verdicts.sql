-- The verdict that stands for each known output and judge.
SELECT output_id, run_id, example_id, judge, verdict
FROM verdicts JOIN eval_outputs USING (output_id)
QUALIFY row_number() OVER (PARTITION BY output_id, judge ORDER BY verdict_id DESC) = 1
