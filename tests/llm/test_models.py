"""Test gradients against finite differences, and boosted trees and calibration against known ground truth."""

import numpy as np
import pytest

from lakesift.llm.models import char_cnn
from lakesift.llm.models.boosting import BoostedTrees
from lakesift.llm.models.calibration import Calibration
from lakesift.llm.models.gru import PADDING, ByteGru
from lakesift.llm.models.optimizer import sigmoid
from lakesift.storage.workspace import create_small_dataframe


def assert_gradients_match(network, loss_fn, gradients_fn, rng):
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    for name, gradient in gradients_fn().items():
        original = network.weights[name]
        direction = rng.normal(size=original.shape)
        if isinstance(network, ByteGru) and name == "embedding":
            direction[PADDING] = 0
        losses = []
        for step in (1e-7, -1e-7):
            network.weights[name] = original + step * direction
            losses.append(loss_fn())
        network.weights[name] = original
        assert (gradient * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-7, rel=1e-4
        ), name


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, 3, rng)
    labels = np.array([0, 2, 1, 1])
    windows = rng.integers(0, 256, (9, 4))
    windows[5:, 1] = PADDING

    def compute_loss():
        return -np.log(network.probabilities(windows)[:, labels, np.arange(4)])[
            windows != PADDING
        ].mean()

    assert_gradients_match(
        network, compute_loss, lambda: network.gradients(windows, labels), rng
    )
    assert np.allclose(
        network.probabilities(windows)[:5, :, 1],
        network.probabilities(windows[:5])[:, :, 1],
    )


def test_backpropagation_through_convolution_and_pooling(monkeypatch):
    monkeypatch.setattr(char_cnn, "_POSITIONS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    network = char_cnn.CharCnn(rng)
    labels = np.array([True, False, True])
    examples = [
        ("key = ", "aB3dE5", "\n"),
        ("", "x", ""),
        ("é🚧", "a longer candidate", " after"),
    ]

    def compute_loss():
        return -np.log(
            sigmoid(np.where(labels, 1, -1) * network.margins(examples))
        ).mean()

    assert_gradients_match(
        network, compute_loss, lambda: network.gradients(examples, labels), rng
    )
    assert network.margins(examples[1:2]) == pytest.approx(
        network.margins(examples)[1:2]
    )


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(2).integers(-5, 6, (1500, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 1] < -2)
    trees = BoostedTrees.fit(features[:1000], labels[:1000], trees=20, depth=3)
    assert np.array_equal(trees.margins(features[1000:]) > 0, labels[1000:])
    features_df = create_small_dataframe(
        spark, [(row,) for row in features[:50].tolist()], "inputs array<double>"
    )
    assert [
        margin
        for (margin,) in features_df.selectExpr(trees.margin_sql("inputs")).collect()
    ] == pytest.approx(trees.margins(features[:50]))


def test_calibration_recovers_true_coefficients_and_meets_min_recall():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    calibration = Calibration.fit(margins, labels, min_recall=0.95)
    assert calibration[:2] == pytest.approx((0.5, -1), abs=0.06)
    is_detected = calibration.probabilities(margins[labels]) >= calibration.threshold
    assert 0.95 <= is_detected.mean() < 0.9502
    assert Calibration.fit(margins, labels, min_recall=0.1).threshold == 0.5
