WITH
{{facts}}
SELECT origin,
       dest,
       count(*) AS arrivals,
       avg(arr_delay_new) AS mean_delay,
       quantile_cont(arr_delay_new, 0.5) AS p50,
       quantile_cont(arr_delay_new, 0.9) AS p90,
       quantile_cont(arr_delay_new, 0.99) AS p99,
       max(arr_delay_new) AS max_delay
FROM facts
WHERE in_scope AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay_new IS NOT NULL
GROUP BY ALL
