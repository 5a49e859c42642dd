SELECT topic, count(*) AS cnt FROM (SELECT unnest(topics) AS topic FROM parsed_insights)
GROUP BY topic ORDER BY cnt DESC
