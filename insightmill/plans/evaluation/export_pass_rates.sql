SELECT run_name, judge, source_column, count(*) AS n_total, count(passed) AS n_scored,
       count(*) FILTER (passed) AS n_passed,
       coalesce(n_passed / nullif(n_scored, 0), 0) AS pass_rate
FROM exported_cells GROUP BY run_name, judge, source_column
