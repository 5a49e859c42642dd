SELECT run_id, judge, n_total, n_scored, n_passed, pass_rate FROM run_rates
