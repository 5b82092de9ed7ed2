WITH RECURSIVE strong AS (
    SELECT * FROM {{watchlist_correlations}} WHERE correlation >= 0.6
), links AS (
    SELECT currency_a AS source, currency_b AS target FROM strong
    UNION ALL
    SELECT currency_b, currency_a FROM strong
), reach AS (
    SELECT currency, currency AS member FROM {{usable_quotes}}
    UNION
    SELECT currency, target FROM reach JOIN links ON member = source
)
SELECT currency, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reach
GROUP BY currency
