-- Every registered template with its version.
SELECT *, (row_number() OVER (PARTITION BY prompt_name ORDER BY seq))::INT AS prompt_version
FROM prompt_log
