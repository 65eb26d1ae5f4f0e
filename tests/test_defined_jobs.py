"""Verify that every batch job expressible in SQL matches its reference query exactly."""

import re
import shutil

import pytest

from lagline.plans import (
    digits,
    retail_features,
)
from tests.awkward_tables import write_table
from tests.support import get_physical_plan


def test_scan_pushes_down_season_filters_and_prunes_columns(spark, tables):
    plan = get_physical_plan(retail_features.item_bin_edges_approx(spark, tables))
    assert (
        "GreaterThanOrEqual(sale_date,2016-06-01)" in plan
        and "GreaterThanOrEqual(unit_sales,0.0)" in plan
    )
    assert "onpromotion" not in plan
