WITH tallies AS (
    SELECT example_id, count(verdict) AS scored, count(*) FILTER (verdict <> 'pass') AS failures,
           failures / scored AS failure_rate,
           count(DISTINCT run_id) FILTER (verdict <> 'pass') AS failed_runs
    FROM final_verdicts WHERE judge = 'sentiment_correctness' GROUP BY example_id
)
SELECT tallies.*, expected_sentiment, review[:200] AS preview
FROM tallies JOIN golden_reviews USING (example_id) WHERE scored >= 3 AND failure_rate > 0.5
