WITH hints AS (
    SELECT franchiseid,
           translate(trim(summary, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS hint,
           count(*) AS cnt, max(review_date) AS last_date
    FROM newest_insights WHERE has_feedback AND hint <> '' GROUP BY 1, 2
)
SELECT franchiseid, (row_number() OVER (PARTITION BY franchiseid ORDER BY cnt DESC, hint))::INT
           AS place,
       hint, cnt, last_date
FROM hints QUALIFY place <= 3
