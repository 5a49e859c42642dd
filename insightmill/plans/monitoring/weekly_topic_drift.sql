WITH live AS (
    SELECT * FROM (SELECT date_trunc('week', review_date)::DATE AS week_start, unnest(topics)
               AS item
                   FROM parsed_insights WHERE review_date IS NOT NULL)
    WHERE item IN (SELECT topic FROM known_topics)
), labelled AS (
    SELECT * FROM (SELECT unnest(expected_topics) AS item FROM golden_reviews)
    WHERE item IN (SELECT topic FROM known_topics)
), weekly AS (
    SELECT week_start, topic, count(*) AS mentions, avg((item = topic)::INT) AS part
    FROM live, known_topics GROUP BY week_start, topic
), golden AS (
    SELECT topic, avg((item = topic)::INT) AS part FROM labelled, known_topics GROUP BY topic
)
SELECT w.week_start, w.mentions, sum(abs(w.part - p.part)) / 2 AS drift_from_previous,
       sum(abs(w.part - g.part)) / 2 AS drift_from_golden
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.topic = w.topic
LEFT JOIN golden g ON g.topic = w.topic
GROUP BY 1, 2
