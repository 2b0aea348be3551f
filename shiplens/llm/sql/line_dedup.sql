-- Each text without the lines whose token sets are 80% like an earlier line's, from all pairs.
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS tokens
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), uses AS (
    SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines
), repeats AS (
    SELECT DISTINCT later.place, true AS is_repeat
    FROM uses later JOIN uses earlier ON later.token = earlier.token AND earlier.place < later.place
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    if(
        count(line) = 0,
        NULL,
        ifnull(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_repeat IS NULL), '')
    ) AS text,
    count(*) FILTER (len(tokens) > 0) AS n_lines,
    count(is_repeat) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (place)
GROUP BY doc_id
