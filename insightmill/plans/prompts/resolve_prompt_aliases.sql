SELECT prompt_name, alias_name, 'prompts:/' || prompt_name || '@' || alias_name AS uri,
       prompt_version, template_text, seq IS NOT NULL AS resolved
FROM assigned_aliases LEFT JOIN numbered_prompts USING (prompt_name, prompt_version)
