SELECT review_id, to_json({
           'sentiment': sentiment, 'topics': topics,
           'actionable_feedback': {'has_feedback': has_feedback, 'summary': summary}
       })::VARCHAR AS insight_json
FROM newest_insights WHERE sentiment IS NOT NULL
