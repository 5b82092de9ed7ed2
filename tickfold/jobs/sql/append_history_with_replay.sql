SELECT * EXCLUDE (arrival) FROM {{distinct_ticks}}
