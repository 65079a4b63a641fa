SELECT endpoint, window_start, count(*) AS replies, count(*) FILTER (NOT usable) AS failures,
    count(info.error_message) FILTER (NOT usable) AS service_errors, failures / replies AS failure_rate
FROM (
    SELECT *, to_timestamp((epoch_us(replied_at) // 21600000000 - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM {{judged_replies}}
)
GROUP BY endpoint, window_start
