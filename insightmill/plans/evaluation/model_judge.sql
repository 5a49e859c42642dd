WITH cases AS (
    SELECT output_id, reply, to_json({'review': o.review})::VARCHAR AS inputs,
           to_json({'sentiment': expected_sentiment, 'topics': expected_topics})::VARCHAR
               AS expectations
    FROM eval_outputs o LEFT JOIN golden_reviews USING (example_id)
), questions AS (
    SELECT output_id, judge, reply, array_to_string(
        [fixed[i] || CASE names[i] WHEN 'inputs' THEN inputs WHEN 'outputs' THEN reply
                                   WHEN 'expectations' THEN expectations ELSE '' END
         FOR i IN range(1, len(fixed) + 1)], '') AS question
    FROM cases, judge_templates
)
SELECT output_id, judge,
       CASE WHEN reply IS NULL OR contains(question, '```') THEN NULL
            WHEN len(string_split(question, 'positive')) % 2 = 1 THEN 'pass' ELSE 'fail' END
                AS verdict,
       CASE WHEN reply IS NULL THEN 'no_output'
            WHEN contains(question, '```') THEN 'bad_verdict' END AS error_code
FROM questions
