-- Messages per 10-second arrival bucket and rate per second.
SELECT epoch_ms(epoch_ms(received_at) - (((epoch_ms(received_at) % 10000) + 10000) % 10000)) AS bucket_start,
       count(*) AS messages, count(*) / 10.0 AS rate
FROM trade_messages
GROUP BY 1
