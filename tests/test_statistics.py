"""Edge-case tests for correlations, histograms and box plots."""

import numpy as np
import pandas as pd
import pytest
from storypulse.operators.statistics import box_statistics, histogram


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = histogram(
        spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double"), "x", bins=4
    ).collect()
    assert bins == [
        (0, 1.5, 1.75, 0),
        (1, 1.75, 2.0, 0),
        (2, 2.0, 2.25, 2),
        (3, 2.25, 2.5, 0),
    ]


def test_box_plot_whiskers_exclude_outliers(spark):
    values = [("Low", value) for value in (1, 2, 2, 2, 5, 6, 7, 8, 9, 100)] + [
        ("Mid", value) for value in (0, 0, 0, 8)
    ]
    df = spark.createDataFrame(
        [(0, *row) for row in values], "post_id bigint, tier string, x int"
    )
    assert [row[2:] for row in box_statistics(df, ["x"]).collect()] == [
        (10, 2, 5.5, 7.75, 1, 9, 1),
        (4, 0, 0, 2, 0, 2, 1),
        (0, None, None, None, None, None, 0),
        (0, None, None, None, None, None, 0),
    ]
