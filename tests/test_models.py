"""Model jobs with a model of few rounds, and reconciliation of saved tables."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.plans import models


def test_results_count_as_known_at_a_step(spark):
    # Made-up results: two for one transaction, one that arrives late and one without an amount.
    rows = [(1, 5, "C1", "M1", 2, 10.0, 1), (2, 7, "C1", "M1", 2, 10.0, 0), (3, 9, "C1", "M1", 2, 10.0, 1), (4, 9, "C2", "M1", 2, 1.0, 1), (5, 3, "C3", "M1", 2, None, 1)]
    labels = spark.createDataFrame(rows, "label_id long, label_step int, nameOrig string, nameDest string, step int, amount double, isFraud int")
    known = lambda step: {r.label_key: r.known_fraud for r in models.known_results(labels, step).collect()}
    assert known(8) == {"C1|M1|2|10.00": 0}
    assert known(9) == {"C1|M1|2|10.00": 1, "C2|M1|2|1.00": 1}


def test_retraining_adds_only_transactions_with_results(spark, small):
    rows = {r.model: r for r in models.retrain_on_new_labels(spark, small, rounds=2).collect()}
    old, new = rows["original"], rows["retrained"]
    assert new.train_rows > old.train_rows and new.test_rows == old.test_rows > 0
    table = models.feature_table(spark, small).where("amount_to_balance_ratio IS NOT NULL")
    assert old.train_rows == table.where("step <= 354").count() and old.test_rows == table.where("step > 600").count()
