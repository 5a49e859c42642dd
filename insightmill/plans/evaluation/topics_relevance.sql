WITH lists AS (
    SELECT output_id, CASE WHEN reply IS NOT NULL THEN list_distinct(coalesce(topics, [])) END
               AS given,
           coalesce(expected_topics, []) AS wanted
    FROM eval_outputs LEFT JOIN golden_reviews USING (example_id)
    LEFT JOIN strict_replies ON raw = reply
)
SELECT output_id, len([t FOR t IN given IF list_contains(wanted, t)])::INT AS matched,
       (len(given) - matched)::INT AS extra,
       CASE WHEN matched >= 1 AND extra = 0 THEN 'pass' WHEN given IS NOT NULL THEN 'fail' END
           AS verdict
FROM lists
