WITH candidates AS (
    SELECT if(is_valid, sentiment, 'unusable') AS stratum, review_id, review
    FROM parsed_insights ANTI JOIN golden_reviews USING (review) WHERE review <> ''
    QUALIFY row_number() OVER (PARTITION BY review ORDER BY processed_at DESC, review_id DESC) = 1
)
SELECT stratum, (row_number() OVER (PARTITION BY stratum ORDER BY sha256(review)))::INT AS pick_no,
       review_id, review
FROM candidates QUALIFY pick_no <= 30
