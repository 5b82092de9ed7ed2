WITH applied AS {{decoded_messages}}
SELECT * FROM {{last_values}}
