-- Every raw review row with its score and answer time read, repeats included.
SELECT
    *,
    try_cast(regexp_extract(review_score, '^-?\d+(\.\d+)?$') AS DOUBLE) AS score,
    try_strptime(
        regexp_extract(review_answer_timestamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
        '%Y-%m-%d %H:%M:%S'
    ) AS answered_ts
FROM raw_order_reviews
