SELECT review_id, CAST(length(coalesce(text, '')) AS INTEGER) AS text_length,
       CASE WHEN length(coalesce(text, '')) <> 0 THEN useful / length(coalesce(text, '')) END AS useful_per_char,
       useful + funny + cool AS votes,
       CASE WHEN useful + funny + cool > 0 THEN useful / (useful + funny + cool) END AS useful_share
FROM business_reviews
