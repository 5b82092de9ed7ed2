-- Each tick once, under the history's column names.
SELECT DISTINCT tick_seq, tick_seq AS arrival, batch_id, id AS currency, last_updated AS dates,
       current_price AS price, total_volume AS volume, market_cap
FROM tick_batches
