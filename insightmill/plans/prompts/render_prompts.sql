WITH templates AS (
    SELECT prompt_name, prompt_version,
           string_split_regex(template_text, '\{\{ *(review|franchiseid|review_date) *\}\}')
               AS fixed,
           regexp_extract_all(template_text, '\{\{ *(review|franchiseid|review_date) *\}\}', 1)
               AS names
    FROM assigned_aliases JOIN numbered_prompts USING (prompt_name, prompt_version)
    WHERE alias_name = 'production'
), pieces AS (
    SELECT review_id, prompt_name, prompt_version,
           [fixed[i] || CASE names[i] WHEN 'review' THEN review
                                      WHEN 'franchiseid' THEN franchiseid::VARCHAR
                                      WHEN 'review_date' THEN review_date::VARCHAR
                                      ELSE '' END FOR i IN range(1, len(fixed) + 1)] AS parts
    FROM newest_reviews, templates
)
SELECT review_id, prompt_name, prompt_version,
       CASE WHEN list_count(parts) = len(parts) THEN array_to_string(parts, '') END AS prompt
FROM pieces
