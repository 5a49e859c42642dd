WITH opinions AS (
    SELECT model_name, verdict = 'pass' AS by_judge,
           coalesce(sentiment = expected_sentiment, false) AS by_rule
    FROM verdicts JOIN eval_outputs USING (output_id) JOIN golden_reviews USING (example_id)
    JOIN strict_replies ON raw = reply
    WHERE judge = 'sentiment_correctness' AND verdict IN ('pass', 'fail')
), tallies AS (
    SELECT model_name,
           count(*) FILTER (by_judge AND by_rule) AS both_pass,
           count(*) FILTER (by_judge AND NOT by_rule) AS judge_only,
           count(*) FILTER (by_rule AND NOT by_judge) AS rule_only,
           count(*) FILTER (NOT by_judge AND NOT by_rule) AS both_fail,
           avg((by_judge = by_rule)::INT) AS agreement,
           avg(by_judge::INT) * avg(by_rule::INT)
               + (1 - avg(by_judge::INT)) * (1 - avg(by_rule::INT)) AS chance
    FROM opinions GROUP BY model_name
)
SELECT * EXCLUDE (chance), round((agreement - chance) / nullif(1 - chance, 0), 9) AS kappa
FROM tallies
