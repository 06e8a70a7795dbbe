"""Plan shape: filters and columns reach the scan, no Python in batch plans, no single-task windows."""

from sensorhouse.plans import gold, insights, landing
from sensorhouse.settings import EVENT_FIELDS
from tests.reference import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plans_prune_columns_and_stay_on_the_jvm(spark):
    folder = data_dir("sf0.01")
    for df in [gold.hourly_metrics(spark, folder), gold.location_metrics(spark, folder), insights.late_events(spark, folder)]:
        plan = _plan(df)
        assert "ReadSchema" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_offline_intervals_window_is_partitioned_by_device_and_bucket(spark):
    plan = _plan(insights.offline_intervals(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan


def test_landing_parse_runs_once_per_line(spark):
    plan = landing.silver_run_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_the_kind_of_each_landing_value_is_found_once(spark):
    plan = landing.coerce_events(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") == len(EVENT_FIELDS)


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.split("\n")
    return [lines[i + 1].strip() for i, line in enumerate(lines[:-1]) if "Exchange SinglePartition" in line]


# What may be gathered into one partition: a global partial aggregate (one row per map partition),
# a top-k, or the per-partition count table of the distributed numbering.
_SMALL_INPUTS = ("HashAggregate(keys=[]", "ObjectHashAggregate(keys=[]", "SortAggregate(key=[]",
                 "TakeOrderedAndProject", "HashAggregate(keys=[_pid", "GlobalLimit", "LocalLimit")
