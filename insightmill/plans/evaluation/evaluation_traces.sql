WITH sides AS (
    SELECT 'production' AS alias_name, production AS prompt_version FROM extractor_aliases
    UNION ALL SELECT 'staging', staging FROM extractor_aliases
), requests AS (
    SELECT review, to_json({'review': review})::VARCHAR AS inputs FROM golden_reviews
)
SELECT sha256(inputs) AS request_hash, inputs, alias_name, prompt_version, answer AS response,
       CASE WHEN answer IS NOT NULL THEN 1 + prompt_length // 4 END AS input_tokens,
       1 + length(answer) // 4 AS output_tokens,
       CASE WHEN answer IS NULL THEN 'too_long' END AS error_code
FROM requests JOIN dry_runs ON sent_review = review JOIN sides ON sent_version = prompt_version
