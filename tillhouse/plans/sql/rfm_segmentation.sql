SELECT
    customer_id, recency, frequency, cents / 100 AS monetary,
    r AS r_score, f AS f_score, m AS m_score, code AS rfm_code, customer_segment
FROM {{rfm_scorings}}
WHERE scoring = 'all'
