-- Each message with its tick.
WITH objects AS {{message_objects}}
SELECT * FROM {{decoded_objects}}
