-- uses: checked_responses
SELECT
    to_timestamp(floor(epoch_ms(fetched_at) / 3600000) * 3600) AS hour_start,
    count(*) AS n_responses,
    count(*) FILTER (http_status = 429) AS n_rate_limited,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_server_errors,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (verdict = 'valid') AS n_valid,
    n_valid / n_responses AS success_rate
FROM checked_responses
GROUP BY hour_start
