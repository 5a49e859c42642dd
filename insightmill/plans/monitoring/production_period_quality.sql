WITH switches AS (
    SELECT * FROM alias_log WHERE prompt_name = 'insight_extractor' AND alias_name = 'production'
    QUALIFY prompt_version IS DISTINCT FROM lag(prompt_version) OVER (ORDER BY assigned_at, seq)
), periods AS (
    SELECT (row_number() OVER history)::INT AS period_no, prompt_version, assigned_at AS valid_from,
           lead(assigned_at) OVER history AS valid_to
    FROM switches WINDOW history AS (ORDER BY assigned_at, seq)
)
SELECT period_no, p.prompt_version, valid_from, valid_to, count(review_id) AS cnt,
       count(*) FILTER (i.prompt_version <> p.prompt_version) AS off_version,
       avg(is_valid::INT) AS valid_share,
       valid_share - lag(valid_share) OVER (ORDER BY period_no) AS share_change
FROM periods p LEFT JOIN parsed_insights i
    ON processed_at >= valid_from AND processed_at < coalesce(valid_to, 'infinity')
GROUP BY 1, 2, 3, 4
