"""Features of measured actuals hold what each day's run could know, and nothing that came later."""

import datetime as dt

import pytest

from pricegrid.operators.point_in_time import SEEN_FEATURES
from pricegrid.plans import jobs

COLUMNS = ["series_id", "ts", *SEEN_FEATURES]


def test_training_takes_the_snapshot(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    jobs.point_in_time_features(spark, root, "seen")
    folds = jobs.train_job(spark, root, test_days=1, n_splits=1, kind="gbt", params={"maxIter": 2, "maxDepth": 3}, weight_method="none",
                           store=jobs.point_in_time_store(spark, root))
    assert folds.count() == 1
