-- Each review's latest delivery.
SELECT new_id AS review_id, franchiseid, review_date, review FROM reviews
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY ingested_at DESC) = 1
