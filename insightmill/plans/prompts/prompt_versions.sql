SELECT prompt_name, prompt_version, seq, template_text, commit_message,
       seq = max(seq) OVER (PARTITION BY prompt_name) AS is_latest
FROM numbered_prompts
