"""Training set preparation: stratified split sizes, train-only scaling and class weights."""

from __future__ import annotations

import os

import numpy as np

from placelens.plans.features import prepare_training_set

DATA = os.environ["TEST_DATA_DIR"]


def test_prepare_training_set(spark):
    df = prepare_training_set(spark, os.path.join(DATA, "sf0.01")).collect()
    assert len({r.gmap_id for r in df}) == len(df)
    for label in (0, 1):
        rows = [r for r in df if r.label == label]
        n = len(rows)
        for split, share in (("train", 0.7), ("validation", 0.15), ("test", 0.15)):
            assert abs(sum(r.split == split for r in rows) - share * n) <= 1
    train = np.array([r.features for r in df if r.split == "train"])
    assert np.allclose(train.mean(0), 0, atol=1e-9)
    n_train = len(train)
    for label in (0, 1):
        c = sum(1 for r in df if r.split == "train" and r.label == label)
        assert all(abs(r.weight - n_train / (2 * c)) < 1e-12 for r in df if r.label == label)


def test_split_is_stable(spark):
    a = prepare_training_set(spark, os.path.join(DATA, "sf0.01")).select("gmap_id", "split")
    b = prepare_training_set(spark, os.path.join(DATA, "sf0.01")).select("gmap_id", "split").repartition(3)
    assert a.exceptAll(b).count() == 0
