SELECT example_id, {'review': review} AS inputs,
       {'sentiment': expected_sentiment, 'topics': expected_topics} AS expectations,
       count(*) OVER () AS total_records
FROM golden_reviews
