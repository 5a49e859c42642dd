SELECT example_id, 'blank_review' AS problem FROM golden_reviews
WHERE review IS NULL OR regexp_full_match(review, '[ \t\r\n]*')
UNION ALL
SELECT example_id, 'bad_sentiment' FROM golden_reviews
WHERE expected_sentiment IS NULL OR expected_sentiment NOT IN ('positive', 'negative', 'neutral')
UNION ALL
SELECT example_id, 'bad_topics' FROM golden_reviews
WHERE coalesce(len(expected_topics), 0) = 0
   OR len(expected_topics) > (SELECT count(*) FROM known_topics
       WHERE list_contains(expected_topics, topic))
UNION ALL
SELECT example_id, 'repeated_text' FROM golden_reviews WHERE review IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY review) > 1
UNION ALL
SELECT example_id, 'conflicting_sentiment' FROM golden_reviews WHERE review IS NOT NULL
QUALIFY count(DISTINCT expected_sentiment) OVER (PARTITION BY review) > 1
