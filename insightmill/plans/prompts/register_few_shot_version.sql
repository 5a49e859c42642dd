WITH shots AS (
    SELECT *, row_number() OVER (PARTITION BY prompt_name ORDER BY ordinal NULLS LAST, shot_id) AS k
    FROM few_shot_examples WHERE example_input IS NOT NULL AND example_output IS NOT NULL
), blocks AS (
    SELECT prompt_name, count(*) AS shot_count,
           string_agg(E'\n# Example ' || k || E'\nReview: ' || example_input
                      || E'\nOutput: ' || example_output || E'\n', '' ORDER BY k) AS block
    FROM shots GROUP BY prompt_name
), highest AS (
    SELECT prompt_name, max(prompt_version) AS last_version FROM numbered_prompts
    GROUP BY prompt_name
)
SELECT prompt_name, prompt_version AS base_version, coalesce(shot_count, 0) AS examples,
       CASE WHEN NOT contains(p.template_text, E'Review:\n{{review}}') THEN 'no_anchor'
            WHEN block IS NULL THEN 'no_examples' ELSE 'registered' END AS status,
       CASE WHEN status = 'registered' THEN last_version + 1 END AS new_version,
       CASE WHEN status = 'registered' THEN replace(
           p.template_text, E'Review:\n{{review}}', block || E'\n# Target\nReview:\n{{review}}')
       END AS template_text
FROM assigned_aliases JOIN numbered_prompts p USING (prompt_name, prompt_version)
JOIN highest USING (prompt_name) LEFT JOIN blocks USING (prompt_name)
WHERE alias_name = 'production'
