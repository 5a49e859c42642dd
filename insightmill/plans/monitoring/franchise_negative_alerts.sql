WITH weekly AS (
    SELECT franchiseid, date_trunc('week', review_date)::DATE AS week_start, count(*) AS cnt,
           count(*) FILTER (sentiment = 'negative') AS negatives
    FROM newest_insights WHERE is_valid AND franchiseid IS NOT NULL AND review_date IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT *, (sum(negatives) OVER same_week - negatives) / nullif(sum(cnt) OVER same_week - cnt, 0)
                  AS others_share
    FROM weekly WINDOW same_week AS (PARTITION BY week_start)
)
SELECT *,
       CASE WHEN others_share > 0 AND others_share < 1 THEN round(
           (negatives - cnt * others_share) / sqrt(cnt * others_share * (1 - others_share)), 9)
       END AS z_score,
       coalesce(cnt >= 10 AND z_score > 3, false) AS flagged
FROM compared
