SELECT review_id, franchiseid, prompt_version, processed_at, insight FROM review_insights
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY insight IS NULL, processed_at DESC) = 1
