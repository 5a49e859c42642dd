WITH marks AS (
    SELECT run_id, topic, coalesce(list_contains(topics, topic), false) AS given,
           list_contains(expected_topics, topic) AS wanted
    FROM eval_outputs JOIN golden_reviews USING (example_id) JOIN strict_replies ON raw = reply,
         known_topics
    WHERE expected_topics IS NOT NULL
)
SELECT run_id, topic, count(*) FILTER (given AND wanted) AS tp,
       count(*) FILTER (given AND NOT wanted) AS fp, count(*) FILTER (wanted AND NOT given) AS fn,
       tp / nullif(tp + fp, 0) AS topic_precision, tp / nullif(tp + fn, 0) AS topic_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM marks GROUP BY run_id, topic
