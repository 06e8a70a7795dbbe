"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from sensorhouse.plans import  gold, insights
from tests.reference import assert_same, data_dir


@pytest.mark.parametrize("module,name", [(gold, "hourly_metrics"), (gold, "location_metrics"), (insights, "offline_intervals")])
def test_job_matches_sql_at_larger_scale(spark, module, name):
    folder = data_dir("sf0.1")
    assert_same(getattr(module, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)
