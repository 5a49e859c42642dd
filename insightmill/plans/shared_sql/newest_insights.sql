-- Each review's most recently processed insight.
SELECT * FROM parsed_insights
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY processed_at DESC) = 1
