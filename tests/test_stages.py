"""Retraining from stored stages, delivered files and lost opens, against brute force and laws."""

from __future__ import annotations

import gzip
import json
import math

import numpy as np
import pytest

from feedrank.plans import log, ranking
from feedrank.plans.model import ClickModel


def test_metrics_of_stored_predictions(spark, sf01, tmp_path):
    ranking.make_predictions(spark, sf01, str(tmp_path))
    (path,) = (tmp_path / "predictions").iterdir()
    assert ranking.evaluate_predictions(spark, sf01, str(path)).collect() == ranking.evaluate_predictions(spark, sf01).collect()
