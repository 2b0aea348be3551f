-- Score and lateness of the deliveries that have a score.
-- uses: review_vs_latency
SELECT * FROM review_vs_latency WHERE review_score IS NOT NULL
