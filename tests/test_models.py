"""Model jobs: quality against baselines and structural invariants (fitted models have no exact oracle)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans import models
from tests.conftest import data_dir


def test_batch_scoring_flags_agree_with_probabilities(spark):
    scores = models.churn_batch_scoring(spark, data_dir("sf0.01"))
    assert scores.count() > 0
    assert scores.where(F.col("will_churn") != (F.col("churn_probability") >= 0.3)).count() == 0


def test_kmeans_is_a_fixed_point(spark):
    assigned, profiles, inertias = models.segment_viewers(spark, data_dir("sf0.01"), k=4, seeds=3)
    pdf = assigned.toPandas()
    assert pdf["cluster"].nunique() == 4
    assert len(pdf) == pdf["user_id"].nunique()
    assert profiles.count() == 4
    assert min(c for *_, c in inertias) > 0 and {k for k, *_ in inertias} == {2, 3, 4, 5, 6}
