WITH applied AS {{decoded_messages}}
SELECT *
FROM {{last_values}}
JOIN (
    SELECT currency, count(*) AS n_history_rows, max(dates) AS newest_dates
    FROM applied
    GROUP BY currency
) USING (currency)
