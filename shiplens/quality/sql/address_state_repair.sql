-- Each customer's and seller's state, tidied or filled in from the zip prefix.
WITH addresses (party, party_id, prefix, raw_state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM raw_customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM raw_sellers
), votes AS (
    SELECT
        geolocation_zip_code_prefix AS prefix, upper(trim(geolocation_state)) AS vote, count(*) AS n
    FROM (SELECT DISTINCT * FROM raw_geolocation)
    WHERE regexp_full_match(geolocation_state, ' *[A-Za-z]{2} *')
    GROUP BY ALL
), judged AS (
    SELECT
        *, if(regexp_full_match(raw_state, ' *[A-Za-z]{2} *'), upper(trim(raw_state)), NULL) AS own
    FROM addresses
    LEFT JOIN (
        SELECT prefix, first(vote ORDER BY n DESC, vote) AS zip_state FROM votes GROUP BY prefix
    ) USING (prefix)
)
SELECT
    party, party_id, raw_state, zip_state,
    coalesce(own, zip_state) AS state,
    CASE
        WHEN state IS NULL THEN 'unresolved'
        WHEN own IS NULL THEN 'filled'
        WHEN zip_state <> own THEN 'conflict'
        WHEN raw_state <> own THEN 'tidied'
        ELSE 'unchanged'
    END AS outcome
FROM judged
