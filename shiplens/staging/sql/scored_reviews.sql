-- Distinct reviews with a score within the scale.
-- uses: review_rows
SELECT DISTINCT * FROM review_rows WHERE score BETWEEN 1 AND 5
