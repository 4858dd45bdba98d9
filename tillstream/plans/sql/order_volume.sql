SELECT grain, country, date_trunc(grain, order_ts) AS bucket_start, count(*) AS order_count
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {dated_orders})
GROUP BY ALL
