"""Every job with a SQL statement of its answer matches DuckDB on the same files."""

import pytest

from orderlens.plans import books, delivery, guests, habits, history, loyalty, marts, orders, quality, state, trips
from orderlens.plans.cleaning import clean_deliveries_job, clean_order_lines_job
from tests.helpers import assert_same

CASES = {
    "customer_spend": (loyalty.customer_spend_job, loyalty.CUSTOMER_SPEND_SQL),
    "visit_days": (loyalty.visit_days_job, loyalty.VISIT_DAYS_SQL),
    "first_purchase": (loyalty.first_purchase_job, loyalty.FIRST_PURCHASE_SQL),
    "top_product": (loyalty.top_product_job, loyalty.TOP_PRODUCT_SQL),
    "favorite_products": (loyalty.favorite_products_job, loyalty.FAVORITE_PRODUCTS_SQL),
    "member_ledger": (loyalty.member_ledger_job, loyalty.MEMBER_LEDGER_SQL),
    "first_after_joining": (loyalty.first_after_joining_job, loyalty.FIRST_AFTER_JOINING_SQL),
    "last_before_joining": (loyalty.last_before_joining_job, loyalty.LAST_BEFORE_JOINING_SQL),
    "pre_membership_totals": (loyalty.pre_membership_totals_job, loyalty.PRE_MEMBERSHIP_TOTALS_SQL),
    "loyalty_points": (loyalty.loyalty_points_job, loyalty.LOYALTY_POINTS_SQL),
    "promo_points": (loyalty.promo_points_job, loyalty.PROMO_POINTS_SQL),
    "ranked_ledger": (loyalty.ranked_ledger_job, loyalty.RANKED_LEDGER_SQL),
    "loyalty_points_all": (loyalty.loyalty_points_all_job, loyalty.LOYALTY_POINTS_ALL_SQL),
    "member_dedup": (loyalty.member_dedup_job, loyalty.MEMBER_DEDUP_SQL),
    "customer_profile": (loyalty.customer_profile_job, loyalty.CUSTOMER_PROFILE_SQL),
    "member_cohort_spend": (loyalty.member_cohort_spend_job, loyalty.MEMBER_COHORT_SPEND_SQL),
    "rfm_scores": (loyalty.rfm_scores_job, loyalty.RFM_SCORES_SQL),
    "clean_purchases": (marts.clean_purchases_job, marts.CLEAN_PURCHASES_SQL),
    "sales_cube": (marts.sales_cube_job, marts.SALES_CUBE_SQL),
    "dish_recommendations": (marts.dish_recommendations_job, marts.DISH_RECOMMENDATIONS_SQL),
    "member_statements": (marts.member_statement_run_job, marts.MEMBER_STATEMENTS_SQL),
    "customer_basket_pairs": (marts.customer_basket_pairs_job, marts.CUSTOMER_BASKET_PAIRS_SQL),
    "menu_price_history": (loyalty.menu_price_history_job, loyalty.MENU_PRICE_HISTORY_SQL),
    "items_ordered": (orders.items_ordered_job, orders.ITEMS_ORDERED_SQL),
    "unique_orders": (orders.unique_orders_job, orders.UNIQUE_ORDERS_SQL),
    "courier_deliveries": (orders.courier_deliveries_job, orders.COURIER_DELIVERIES_SQL),
    "delivered_by_item": (orders.delivered_by_item_job, orders.DELIVERED_BY_ITEM_SQL),
    "delivered_by_item_semi": (orders.delivered_by_item_semi_job, orders.DELIVERED_BY_ITEM_SEMI_SQL),
    "customer_item_pivot": (orders.customer_item_pivot_job, orders.CUSTOMER_ITEM_PIVOT_SQL),
    "max_order_size": (orders.max_order_size_job, orders.MAX_ORDER_SIZE_SQL),
    "max_order_size_ranked": (orders.max_order_size_ranked_job, orders.MAX_ORDER_SIZE_RANKED_SQL),
    "change_counts": (orders.change_counts_job, orders.CHANGE_COUNTS_SQL),
    "change_counts_semi": (orders.change_counts_semi_job, orders.CHANGE_COUNTS_SEMI_SQL),
    "change_counts_clean": (orders.change_counts_clean_job, orders.CHANGE_COUNTS_CLEAN_SQL),
    "both_changes": (orders.both_changes_job, orders.BOTH_CHANGES_SQL),
    "both_changes_clean": (orders.both_changes_clean_job, orders.BOTH_CHANGES_CLEAN_SQL),
    "volume_by_hour": (orders.volume_by_hour_job, orders.VOLUME_BY_HOUR_SQL),
    "hourly_weekday_volume": (orders.hourly_weekday_volume_job, orders.HOURLY_WEEKDAY_VOLUME_SQL),
    "item_daily_volume": (orders.item_daily_volume_job, orders.ITEM_DAILY_VOLUME_SQL),
    "weekly_order_trend": (orders.weekly_order_trend_job, orders.WEEKLY_ORDER_TREND_SQL),
    "customer_order_sessions": (orders.customer_order_sessions_job, orders.CUSTOMER_ORDER_SESSIONS_SQL),
    "customer_reorder_interval": (orders.customer_reorder_interval_job, orders.CUSTOMER_REORDER_INTERVAL_SQL),
    "recipe_ingredient_rows": (orders.recipe_ingredient_rows_job, orders.RECIPE_INGREDIENT_ROWS_SQL),
    "modifier_frequency": (orders.modifier_frequency_job, orders.MODIFIER_FREQUENCY_SQL),
    "ingredient_usage": (orders.ingredient_usage_job, orders.INGREDIENT_USAGE_SQL),
    "weekly_signups": (delivery.weekly_signups_job, delivery.WEEKLY_SIGNUPS_SQL),
    "weekly_signups_anchored": (delivery.weekly_signups_anchored_job, delivery.WEEKLY_SIGNUPS_ANCHORED_SQL),
    "avg_pickup_minutes": (delivery.avg_pickup_minutes_job, delivery.AVG_PICKUP_MINUTES_SQL),
    "avg_pickup_by_courier": (delivery.avg_pickup_by_courier_job, delivery.AVG_PICKUP_BY_COURIER_SQL),
    "prep_time_by_order": (delivery.prep_time_by_order_job, delivery.PREP_TIME_BY_ORDER_SQL),
    "prep_time_total_minutes": (delivery.prep_time_total_minutes_job, delivery.PREP_TIME_TOTAL_MINUTES_SQL),
    "prep_time_correlation": (delivery.prep_time_correlation_job, delivery.PREP_TIME_CORRELATION_SQL),
    "prep_time_linear_fit": (delivery.prep_time_linear_fit_job, delivery.PREP_TIME_LINEAR_FIT_SQL),
    "avg_customer_distance": (delivery.avg_customer_distance_job, delivery.AVG_CUSTOMER_DISTANCE_SQL),
    "avg_distance_per_trip": (delivery.avg_distance_per_trip_job, delivery.AVG_DISTANCE_PER_TRIP_SQL),
    "duration_range": (delivery.duration_range_job, delivery.DURATION_RANGE_SQL),
    "delivery_speed": (delivery.delivery_speed_job, delivery.DELIVERY_SPEED_SQL),
    "courier_success_rate": (delivery.courier_success_rate_job, delivery.COURIER_SUCCESS_RATE_SQL),
    "courier_success_rate_rounded": (
        delivery.courier_success_rate_rounded_job, delivery.COURIER_SUCCESS_RATE_ROUNDED_SQL,
    ),
    "courier_daily_scorecard": (delivery.courier_daily_scorecard_job, delivery.COURIER_DAILY_SCORECARD_SQL),
    "courier_first_pickup_lag": (delivery.courier_first_pickup_lag_job, delivery.COURIER_FIRST_PICKUP_LAG_SQL),
    "courier_shift_load": (delivery.courier_shift_load_job, delivery.COURIER_SHIFT_LOAD_SQL),
    "courier_retention": (delivery.courier_retention_job, delivery.COURIER_RETENTION_SQL),
    "courier_zone_load": (trips.courier_zone_load_job, trips.COURIER_ZONE_LOAD_SQL),
    "courier_overlapping_trips": (trips.courier_overlapping_trips_job, trips.COURIER_OVERLAPPING_TRIPS_SQL),
    "membership_effect": (guests.membership_effect_job, guests.MEMBERSHIP_EFFECT_SQL),
    "reorder_survival": (habits.reorder_survival_job, habits.REORDER_SURVIVAL_SQL),
    "volume_anomalies": (habits.volume_anomalies_job, habits.VOLUME_ANOMALIES_SQL),
    "column_audit": (quality.column_audit_job, quality.COLUMN_AUDIT_SQL),
    "referential_check": (quality.referential_check_job, quality.REFERENTIAL_CHECK_SQL),
    "delivery_coverage_check": (quality.delivery_coverage_check_job, quality.DELIVERY_COVERAGE_CHECK_SQL),
    "clean_order_lines": (clean_order_lines_job, delivery.CLEAN_ORDER_LINES_SQL),
    "clean_deliveries": (clean_deliveries_job, delivery.CLEAN_DELIVERIES_SQL),
    "delivery_state_history": (history.delivery_state_history_job, history.DELIVERY_STATE_HISTORY_SQL),
    "customer_history_at_order": (history.customer_history_at_order_job, history.CUSTOMER_HISTORY_AT_ORDER_SQL),
    "month_close": (books.month_close_run_job, books.MONTH_CLOSE_SQL),
    "delivery_status_upsert": (state.delivery_status_upsert_job, state.DELIVERY_STATUS_UPSERT_SQL),
}

ORDERED = {
    "volume_by_weekday": (orders.volume_by_weekday_job, orders.VOLUME_BY_WEEKDAY_SQL),
    "promo_points": (loyalty.promo_points_job, loyalty.PROMO_POINTS_SQL),
    "prep_time_by_order": (delivery.prep_time_by_order_job, delivery.PREP_TIME_BY_ORDER_SQL),
    "delivered_by_item_semi": (orders.delivered_by_item_semi_job, orders.DELIVERED_BY_ITEM_SEMI_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_row_order(spark, data_root, folder, name):
    job, sql = ORDERED[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=True)
