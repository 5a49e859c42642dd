SELECT run_name, example_id, judge, prompt_version, verdict FROM dry_run_verdicts
