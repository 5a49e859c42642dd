-- Each current review's two most similar worked examples.
WITH texts AS (
    SELECT 'review' AS kind, review_id AS id, review AS body FROM newest_reviews
    UNION ALL
    SELECT 'shot', shot_id, example_input FROM few_shot_examples
    WHERE prompt_name = 'insight_extractor' AND example_output IS NOT NULL
), lowered AS (
    SELECT kind, id, string_split(
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS c
    FROM texts WHERE body IS NOT NULL
), gram_sets AS (
    SELECT kind, id, list_distinct([t[1] || t[2] || t[3] FOR t IN list_zip(c, c[2:], c[3:])])
               AS grams
    FROM lowered
), scored AS (
    SELECT r.id AS review_id, s.id AS shot_id, len(list_intersect(r.grams, s.grams)) AS shared,
           coalesce(shared / nullif(len(r.grams) + len(s.grams) - shared, 0), 0) AS similarity
    FROM gram_sets r, gram_sets s WHERE r.kind = 'review' AND s.kind = 'shot'
)
SELECT review_id,
       (row_number() OVER (PARTITION BY review_id ORDER BY similarity DESC, shot_id))::INT AS slot,
       shot_id, similarity
FROM scored QUALIFY slot <= 2
