"""Registry of jobs that can be run by name.

Each job takes a SparkSession and a source directory and returns a DataFrame. Jobs that write tables
also take a ``target`` directory.
"""

from shiplens.customers import loyalty, value
from shiplens.delivery import (
    backlog,
    geography,
    outliers,
    promises,
    satisfaction,
    timing,
)
from shiplens.incremental import erasure, geo_delay, history
from shiplens.incremental import orders as stored_orders
from shiplens.models import (
    customers,
    delivery,
    demand,
    depots,
    recommendations,
    reviews,
)
from shiplens.plans import changes, dashboard, ingest, publish, warehouse
from shiplens.quality import addresses, keys, times, values
from shiplens.sales import orders, products, revenue
from shiplens.sellers import punctuality, rankings, reach
from shiplens.streaming import orders as order_streams
from shiplens.streaming import reviews as review_streams
from shiplens.streaming import updates as update_streams

_JOBS = (
    ingest.raw_files_ready,
    ingest.ingest_raw_files,
    ingest.publish_complete_exports,
    ingest.ingest_review_files,
    ingest.csv_to_geo_delay,
    warehouse.warehouse_build,
    warehouse.warehouse_build_resume,
    changes.warehouse_change_audit,
    publish.stg_orders,
    publish.stg_order_items,
    publish.stg_products,
    publish.order_status_flow,
    publish.geo_delivery_delay,
    publish.logistics_efficiency,
    publish.review_vs_latency,
    publish.customer_retention,
    publish.seller_performance,
    dashboard.status_flow_edges,
    dashboard.geo_delay_ranked,
    dashboard.reviewed_latency,
    dashboard.review_scatter_sample,
    publish.dq_staging_report,
    publish.dq_mart_report,
    keys.dq_duplicate_keys,
    keys.dq_orphan_rows,
    keys.orders_without_items,
    times.dq_time_travel,
    times.imputed_delivery_impact,
    values.dq_unknown_statuses,
    values.dq_raw_values,
    values.dq_item_drop_reasons,
    values.raw_column_profile,
    addresses.address_state_repair,
    timing.order_local_times,
    timing.day_diff_modes,
    timing.stage_durations,
    timing.approx_delivery_percentiles,
    outliers.delivery_outliers,
    outliers.sigma_trim_by_state,
    outliers.iterative_sigma_clip,
    outliers.weekly_delay_anomalies,
    geography.zip_centroids,
    geography.delivery_by_distance,
    geography.lane_performance,
    satisfaction.review_by_delay,
    satisfaction.delay_review_correlation,
    backlog.daily_backlog,
    promises.promise_calibration,
    promises.late_delivery_causes,
    value.purchase_sequence,
    value.customer_lifetime_value,
    loyalty.cohort_retention,
    loyalty.repurchase_survival,
    loyalty.repeat_after_late_delivery,
    rankings.seller_performance_deduped,
    rankings.seller_monthly_ranks,
    rankings.seller_revenue_share,
    rankings.seller_adjusted_speed,
    punctuality.rolling_late_rate,
    punctuality.seller_shipping_sla,
    punctuality.seller_history_at_purchase,
    reach.approx_distinct_buyers,
    orders.order_fact,
    orders.order_funnel,
    orders.payment_reconciliation,
    revenue.category_performance,
    revenue.revenue_rollup,
    products.products_bought_together,
    products.product_families,
    products.approx_top_products,
    stored_orders.orders_upsert,
    stored_orders.orders_month_backfill,
    history.order_status_history,
    history.status_transitions,
    geo_delay.geo_delay_incremental,
    erasure.erased_orders_purge,
    order_streams.stream_ingest_orders,
    order_streams.stream_geo_delay,
    order_streams.stream_customer_retention,
    review_streams.stream_delivery_reviews,
    update_streams.stream_status_flow,
    update_streams.stream_hourly_updates,
    update_streams.stream_overdue_orders,
    update_streams.stream_quality_monitor,
    delivery.late_delivery_risk,
    delivery.pending_order_risk,
    delivery.delivery_days_prediction,
    reviews.review_score_drivers,
    reviews.review_text_model,
    reviews.review_complaint_topics,
    customers.repeat_purchase_propensity,
    customers.customer_segments,
    recommendations.product_recommendations,
    demand.category_demand_forecast,
    depots.depot_placement,
)

JOBS = {job.__name__: job for job in _JOBS}
