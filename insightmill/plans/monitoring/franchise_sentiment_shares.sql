SELECT franchiseid, sentiment, count(*) AS cnt,
       (2000 * cnt // sum(cnt) OVER (PARTITION BY franchiseid) + 1) // 2 / 10 AS pct,
       (2000 * sum(cnt) OVER (PARTITION BY sentiment) // sum(cnt) OVER () + 1) // 2 / 10
           AS chain_pct
FROM newest_insights GROUP BY franchiseid, sentiment
