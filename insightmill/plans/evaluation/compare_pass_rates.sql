SELECT run_id, judge, baseline_run_id, base_scored, candidate_scored, base_rate, candidate_rate
FROM compared_rates
