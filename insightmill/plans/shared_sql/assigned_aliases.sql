-- The assignment in force for each name and alias.
SELECT prompt_name, alias_name, prompt_version FROM alias_log
QUALIFY row_number() OVER (PARTITION BY prompt_name, alias_name ORDER BY seq DESC) = 1
