WITH sizes AS (
    SELECT prompt_version, count(review) AS prompts,
           coalesce(sum(length(replace(template_text, '{{review}}', review))), 0)::BIGINT
               AS prompt_chars
    FROM numbered_prompts LEFT JOIN reviews ON true
    WHERE prompt_name = 'insight_extractor' GROUP BY prompt_version
)
SELECT *,
       prompt_chars * (SELECT sum(input_tokens) / nullif(sum(length(request)), 0) FROM traced_calls
                       WHERE input_tokens IS NOT NULL AND request IS NOT NULL) AS est_input_tokens,
       prompts * (SELECT avg(output_tokens) FROM traced_calls c
                  WHERE c.prompt_version = sizes.prompt_version) AS est_output_tokens
FROM sizes
