-- The status flow under the flow chart's column names.
-- uses: order_status_flow
SELECT * FROM order_status_flow AS edges (source, target, value)
