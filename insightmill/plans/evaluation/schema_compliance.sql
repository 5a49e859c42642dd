SELECT output_id, run_id,
       CASE WHEN defect IS NOT NULL THEN 'fail' WHEN reply IS NOT NULL THEN 'pass' END AS verdict,
       defect AS reason
FROM eval_outputs LEFT JOIN strict_replies ON raw = reply
