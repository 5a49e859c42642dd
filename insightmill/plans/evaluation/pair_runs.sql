WITH requests AS (
    SELECT run_id, output_id, review,
           row_number() OVER (PARTITION BY run_id, review ORDER BY example_id, output_id) AS k
    FROM eval_outputs
), base_side AS (
    SELECT r.run_id, output_id, review, k FROM eval_runs r
    JOIN requests q ON q.run_id = baseline_run_id
), candidate_side AS (
    SELECT requests.* FROM eval_runs JOIN requests USING (run_id) WHERE baseline_run_id IS NOT NULL
), pairs AS (
    SELECT coalesce(b.run_id, c.run_id) AS run_id, judge,
           b.output_id AS base_output_id, c.output_id AS candidate_output_id,
           sha256(to_json({'review': coalesce(b.review, c.review)})::VARCHAR) AS request_hash
    FROM base_side b FULL JOIN candidate_side c
        ON b.run_id = c.run_id AND b.review IS NOT DISTINCT FROM c.review AND b.k = c.k, judges
)
SELECT p.*, b.verdict AS base_verdict, c.verdict AS candidate_verdict,
       CASE WHEN base_output_id IS NULL OR candidate_output_id IS NULL THEN 'unpaired'
            WHEN b.verdict IS NULL OR c.verdict IS NULL THEN 'unscored'
            WHEN c.verdict = 'pass' AND b.verdict <> 'pass' THEN 'improved'
            WHEN b.verdict = 'pass' AND c.verdict <> 'pass' THEN 'regressed'
            ELSE 'same' END AS outcome
FROM pairs p
LEFT JOIN final_verdicts b ON b.output_id = base_output_id AND b.judge = p.judge
LEFT JOIN final_verdicts c ON c.output_id = candidate_output_id AND c.judge = p.judge
