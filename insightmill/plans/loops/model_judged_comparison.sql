WITH sides AS (
    SELECT 'production' AS side, production AS used FROM extractor_aliases
    UNION ALL SELECT 'staging', staging FROM extractor_aliases
), cases AS (
    SELECT side, answer, to_json({'review': review})::VARCHAR AS inputs,
           to_json({'sentiment': expected_sentiment, 'topics': expected_topics})::VARCHAR AS labels
    FROM golden_reviews JOIN dry_runs ON sent_review = review JOIN sides ON sent_version = used
    WHERE answer IS NOT NULL
), questions AS (
    SELECT side, judge, array_to_string(
               [fixed[i] || CASE names[i] WHEN 'inputs' THEN inputs WHEN 'outputs' THEN answer
                                          WHEN 'expectations' THEN labels ELSE '' END
                FOR i IN range(1, len(fixed) + 1)], '') AS question
    FROM cases, judge_templates
), marks AS (
    SELECT side, judge, len(string_split(question, 'positive')) % 2 AS passed
    FROM questions WHERE NOT contains(question, '```')
), rates AS (
    SELECT judge,
           count(*) FILTER (side = 'production') AS production_scored,
           count(*) FILTER (side = 'staging') AS staging_scored,
           coalesce(avg(passed) FILTER (side = 'production'), 0) AS production_rate,
           coalesce(avg(passed) FILTER (side = 'staging'), 0) AS staging_rate
    FROM judges LEFT JOIN marks USING (judge) GROUP BY judge
)
SELECT rates.*,
       CASE WHEN production = staging THEN 'same_version'
            WHEN bool_or(production_scored * staging_scored = 0) OVER () THEN 'unscored'
            WHEN bool_and(staging_rate >= production_rate) OVER ()
             AND bool_or(staging_rate > production_rate) OVER () THEN 'promote'
            ELSE 'keep' END AS advice
FROM rates, extractor_aliases
