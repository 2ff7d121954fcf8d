"""Plan shape: no Cartesian products, no per-row Python, pruned scans, broadcast menus."""

import re

import pytest

from orderlens.plans import delivery, history, loyalty, orders, quality

JOBS = {
    "customer_spend": loyalty.customer_spend_job,
    "ranked_ledger": loyalty.ranked_ledger_job,
    "rfm_scores": loyalty.rfm_scores_job,
    "customer_profile": loyalty.customer_profile_job,
    "delivered_by_item": orders.delivered_by_item_job,
    "customer_order_sessions": orders.customer_order_sessions_job,
    "ingredient_usage": orders.ingredient_usage_job,
    "avg_customer_distance": delivery.avg_customer_distance_job,
    "delivery_speed": delivery.delivery_speed_job,
    "delivery_coverage_check": quality.delivery_coverage_check_job,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(spark, data_root, name):
    text = plan(JOBS[name](spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_menu_join_is_broadcast_and_scan_pruned(spark, data_root):
    text = plan(loyalty.customer_spend_job(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in text else True


def test_filters_reach_the_scan(spark, data_root):
    text = plan(orders.volume_by_hour_job(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(order_time)]" in text


@pytest.mark.parametrize("question", [loyalty.customer_profile, loyalty.loyalty_points_all])
def test_tasks_follow_the_purchases(spark, data_root, monkeypatch, question):
    """The purchases are summed by customer and day in one task for each hundred of them."""
    monkeypatch.setattr("orderlens.operators.tasks.TASK_ROWS", 100)
    tables = loyalty.restaurant_tables(spark, f"{data_root}/sf0.001")
    tasks = -(-tables[0].count() // 100)
    assert tasks > 8
    assert re.search(rf"hashpartitioning\(customer_id#\d+, order_date#\d+, {tasks}\)", plan(question(*tables)))


def test_customer_history_deals_its_rows_once(spark, data_root):
    """Reports go to the task of their order, and orders to that of their customer; nothing is dealt anew to be joined."""
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan(history.customer_history_at_order_job(spark, f"{data_root}/sf0.001")))
    assert any(re.fullmatch(r"order_id#\d+L?", keys) for keys in dealt)
    assert not [keys for keys in dealt if "reported_at" in keys or "coalesce" in keys]
