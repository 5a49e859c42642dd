SELECT span_id, c.alias_name, started_at, c.prompt_version AS used_version,
       a.prompt_version AS due_version, assigned_at AS due_since
FROM traced_calls c LEFT JOIN alias_log a
    ON prompt_name = 'insight_extractor' AND a.alias_name = c.alias_name
        AND assigned_at <= started_at
WHERE c.alias_name IS NOT NULL AND c.prompt_version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY assigned_at DESC, seq DESC) = 1
    AND due_version IS DISTINCT FROM used_version
