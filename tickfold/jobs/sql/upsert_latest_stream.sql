WITH applied AS (
    SELECT * FROM {{decoded_messages}}
    WHERE topic IN ('crypto_bitcoin', 'crypto_ethereum', 'crypto_solana', 'crypto_tether')
)
SELECT * FROM {{last_values}}
