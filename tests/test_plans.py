"""Physical plans: pushdown and pruning reach the scan, native jobs stay in the JVM, nothing runs in one task."""

import pytest

from conftest import data_root
from rivulet.jobs import cars, lines, queue, sensors


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


def test_filter_and_columns_reach_the_scan(spark, folder):
    plan = plan_of(sensors.sensor_select_where(spark, folder))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in plan
    assert "ReadSchema: struct<id:string,temperature:double>" in plan


@pytest.mark.parametrize("job", [
    sensors.sensor_count_avg, sensors.sensor_tumble_count_avg, sensors.sensor_window_min, sensors.sensor_id_hash,
    sensors.rising_temperature_alert, sensors.sensor_window_lateness, sensors.temperature_jump_alert,
    cars.car_rolling_max, cars.car_count_window_avg, lines.word_count, lines.sensor_line_ingest,
    queue.car_speed_jdbc_upsert, queue.kafka_sensor_tumble,
])
def test_native_jobs_have_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_rising_alert_orders_each_sensor_once(spark, folder):
    plan = plan_of(sensors.rising_temperature_alert(spark, folder))
    assert plan.count("Sort [id#") == 1 and "DESC" not in plan


def test_top_n_limits_before_the_shuffle(spark, folder):
    plan = plan_of(sensors.sensor_top2_temperature(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_scan_is_split_across_tasks(spark, folder):
    plan = plan_of(sensors.global_running_count(spark, folder))
    assert "hashpartitioning(_bucket" in plan


def test_keyed_scan_splits_hot_keys_when_large(spark, folder, small_buckets):
    plan = plan_of(cars.car_rolling_max(spark, folder))
    assert "hashpartitioning(car_id#" in plan and "_bucket" in plan
