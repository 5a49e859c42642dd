-- The two versions of the insight prompt that a release compares, in one row.
SELECT max(prompt_version) FILTER (alias_name = 'production') AS production,
       max(prompt_version) FILTER (alias_name = 'staging') AS staging
FROM assigned_aliases WHERE prompt_name = 'insight_extractor'
