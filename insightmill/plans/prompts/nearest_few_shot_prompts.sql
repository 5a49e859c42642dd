WITH blocks AS (
    SELECT review_id,
           string_agg(E'\n# Example ' || slot || E'\nReview: ' || example_input
                      || E'\nOutput: ' || example_output || E'\n', '' ORDER BY slot)
               || E'\n# Target\n' AS block
    FROM closest_shots JOIN few_shot_examples USING (shot_id) GROUP BY review_id
), template AS (
    SELECT prompt_version, string_split(template_text, E'Review:\n{{review}}') AS parts
    FROM numbered_prompts JOIN extractor_aliases ON prompt_version = production
    WHERE prompt_name = 'insight_extractor'
)
SELECT review_id, prompt_version,
       list_reduce([replace(part, '{{review}}', review) FOR part IN parts],
                   lambda a, b: a || coalesce(block, '') || E'Review:\n' || review || b) AS prompt
FROM newest_reviews LEFT JOIN blocks USING (review_id), template
WHERE review IS NOT NULL
