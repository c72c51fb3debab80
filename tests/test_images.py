"""Tests for image preprocessing, inference, training and evaluation of logged predictions."""

import math
from collections import Counter

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_sql,
    write_tables,
)
from varietal.plans.images import classifier, preparation, queries
from varietal.plans.predictions import queries as predictions
from varietal.plans.predictions import sql as predictions_sql
from varietal.sources.tables import read_table

PIXELS = np.random.default_rng(8).integers(0, 256, (200, 32, 32, 3), np.uint8)
SPLITS = [
    "test",
    "train",
    "Train",
    *("train" if i % 3 else "test" for i in range(3, 200)),
]
LABELS = [None, -1, *(i % 10 for i in range(2, 200))]
IMAGES = [(i, SPLITS[i], LABELS[i], image.tobytes()) for i, image in enumerate(PIXELS)]
MALFORMED_IMAGES = [(900, "train", 1, None), (901, "train", 1, bytes(3071))]

LEVEL, PEAKED = [0.0] * 10, [0.0] * 9 + [3e38]
PREDICTION_LOG = [
    *[(1, 1, "train", 7, 1, 0, LEVEL)] * 2,
    (1, 1, "train", 7, 2, 9, PEAKED),
    (1, 2, "train", 3, 1, 1, PEAKED),
    (1, 1, "test", 1, 3, 4, LEVEL),
    (1, 2, "test", 1, 3, 4, PEAKED),
    (1, 3, "test", 1, 3, 4, [math.nan] * 10),
    (2, 1, "train", 1, 1, None, LEVEL),
    (2, 1, "train", 1, 2, 10, LEVEL),
    (2, 1, "train", 1, 3, 1, LEVEL[:9]),
    (2, 1, "train", 1, 4, 1, [*LEVEL[:9], None]),
    (2, 1, "train", 1, 5, 1, [*LEVEL[:9], -math.inf]),
    (2, 1, "train", 1, 6, 1, None),
]


@pytest.fixture(scope="module")
def weights(sample_dir):
    return to_tuples(run_sql(sample_dir, "FROM network_weights"))


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, weights):
    return write_tables(
        tmp_path_factory.mktemp("images"),
        labelled_images=IMAGES + MALFORMED_IMAGES,
        network_weights=weights,
        prediction_log=PREDICTION_LOG,
    )


EXPECTED_SQL = {
    predictions.accuracy_curve: predictions_sql.ACCURACY_CURVE,
    predictions.batch_loss: predictions_sql.BATCH_LOSSES,
    predictions.confusion_matrix: predictions_sql.FINAL_CONFUSION,
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def test_tensors_round_trip_to_original_pixels(spark, odd_dir):
    tensors_pdf = (
        queries.tensors(spark, odd_dir).toArrow().to_pandas().sort_values("image_id")
    )
    restored = (
        np.stack(tensors_pdf.tensor).reshape(-1, 3, 32, 32).transpose(0, 2, 3, 1) * 255
    )
    np.testing.assert_allclose(restored, PIXELS, atol=1e-4)
    channel_means = tensors_pdf[["mean_red", "mean_green", "mean_blue"]]
    np.testing.assert_allclose(channel_means, PIXELS.mean(axis=(1, 2)) / 255)
    assert list(tensors_pdf.class_name[:4]) == [None, None, "bird", "cat"]


def test_augmentation_flips_pads_and_crops_images(spark, odd_dir):
    rows = queries.augmented(spark, odd_dir).collect()
    assert {row.image_id for row in rows} == {i for i in range(3, 200) if i % 3}
    for image_id, _, flipped, top, left, pixels in rows:
        image = PIXELS[image_id][:, ::-1] if flipped else PIXELS[image_id]
        padded = np.pad(image, [(4, 4), (4, 4), (0, 0)], mode="reflect")
        assert pixels == padded[top : top + 32, left : left + 32].tobytes()


def test_augmentation_params_are_deterministic_uniform_and_vary_by_epoch(spark):
    ids_df = spark.range(32_400).toDF("image_id")
    first_epoch, repartitioned, second_epoch = (
        sorted(to_tuples(preparation.with_augmentation_params(df, 0, epoch)))
        for df, epoch in ((ids_df, 1), (ids_df.repartition(5), 1), (ids_df, 2))
    )
    assert first_epoch == repartitioned
    assert len(set(first_epoch) & set(second_epoch)) < 400
    counts = Counter(row[1:] for row in first_epoch)
    assert len(counts) == 2 * 9 * 9
    assert all(abs(count - 200) < 5 * math.sqrt(200) for count in counts.values())


@pytest.mark.usefixtures("as_if_large")
def test_epoch_batches_assign_unique_contiguous_positions(spark, odd_dir):
    def get_image_order(epoch, split):
        rows = to_tuples(queries.epoch_batches(spark, odd_dir, epoch=epoch))
        assignments = sorted(
            (batch, slot, image_id)
            for image_id, name, batch, slot in rows
            if name == split
        )
        assert [assignment[:2] for assignment in assignments] == [
            divmod(i, 64) for i in range(len(assignments))
        ]
        return [image_id for _, _, image_id in assignments]

    assert get_image_order(1, "test") == list(range(3, 200, 3))
    shuffled_ids = get_image_order(1, "train")
    assert sorted(shuffled_ids) == [i for i in range(3, 200) if i % 3]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.3
    assert shuffled_ids == get_image_order(1, "train") != get_image_order(2, "train")


def reference_logits(image, state_dict):
    """Run the forward pass layer by layer, in double precision with a channels-first layout."""
    x = image.transpose(2, 0, 1) / 255
    for block in ("block1", "block2", "block3"):
        params = {
            name.removeprefix(f"{block}."): tensor
            for name, tensor in state_dict.items()
        }
        gates = 1 / (
            1
            + np.exp(
                -(params["gate.weight"] @ x.mean(axis=(1, 2)) + params["gate.bias"])
            )
        )
        windows = sliding_window_view(
            np.pad(x, [(0, 0), (1, 1), (1, 1)]), (3, 3), (1, 2)
        )
        x = 0
        for k, gate in enumerate(gates, 1):
            v = np.einsum(
                "chwij,ocij->hwo", windows, params[f"conv{k}.weight"], optimize=True
            )
            v = (v + params[f"conv{k}.bias"] - params["norm.mean"]) / np.sqrt(
                params["norm.var"] + 1e-5
            )
            v = (v * params["norm.weight"] + params["norm.bias"]).transpose(2, 0, 1)
            x = x + gate * sliding_window_view(v, (3, 3), (1, 2)).max(axis=(3, 4)).clip(
                0
            )
    return state_dict["head.weight"] @ x.mean(axis=(1, 2)) + state_dict["head.bias"]


def test_network_scores_match_reference_forward_pass(spark, odd_dir, weights):
    state_dict = {name: np.reshape(values, shape) for name, shape, values in weights}
    scores = sorted(to_tuples(queries.network_scores(spark, odd_dir)))
    assert [image_id for image_id, _, _ in scores] == list(range(200))
    assert all(label == np.argmax(logits) for _, logits, label in scores)
    for image_id, logits, _ in scores[:20]:
        np.testing.assert_allclose(
            logits, reference_logits(PIXELS[image_id], state_dict), atol=1e-4
        )


def test_classifier_trains_and_logs_epoch_metrics(spark, sample_dir, tmp_path):
    result_pdf = queries.trained_predictions(
        spark, sample_dir, str(tmp_path / "progress")
    ).toPandas()
    probabilities = np.stack(result_pdf.probabilities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == result_pdf.predicted_label).all()
    accuracy = (
        (result_pdf.predicted_label == result_pdf.label)
        .groupby(result_pdf.split_name)
        .mean()
    )
    assert accuracy["test"] >= 0.55

    metrics = (
        spark.read.parquet(f"{tmp_path}/progress")
        .sort("epoch_no", "split_name")
        .collect()
    )
    assert [row.epoch_no for row in metrics] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert metrics[-1].step_losses[-1] < metrics[0].step_losses[0] / 2
    assert [row.accuracy for row in metrics[-2:]] == pytest.approx(list(accuracy))
    losses = -np.log(probabilities[np.arange(len(result_pdf)), result_pdf.label])
    assert metrics[-1].mean_loss == pytest.approx(
        losses[result_pdf.split_name == "train"].mean()
    )


def test_learning_curve_improves_from_untrained_baseline(spark, sample_dir):
    curve_pdf = (
        queries.classifier_curve(spark, sample_dir).toPandas().sort_values("epoch_no")
    )
    train_pdf, test_pdf = (
        curve_pdf[curve_pdf.split_name == split] for split in ("train", "test")
    )
    assert list(train_pdf.epoch_no) == list(test_pdf.epoch_no) == list(range(46))
    assert test_pdf.accuracy.iloc[0] < 0.25 and test_pdf.accuracy.iloc[-1] >= 0.55
    assert train_pdf.mean_loss.iloc[-1] < train_pdf.mean_loss.iloc[0] / 2
    assert (curve_pdf.mean_loss >= (1 - curve_pdf.accuracy) * math.log(2)).all()


def test_training_does_not_rescan_images_every_epoch(spark, tmp_path):
    images_df = read_table(
        spark, write_tables(tmp_path, labelled_images=IMAGES), "labelled_images"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = images_df.mapInArrow(count_rows, images_df.schema)
    config = classifier.TrainingConfig(epochs=13, steps_per_epoch=1)
    curve_df = classifier.compute_learning_curve(
        instrumented_df, str(tmp_path / "progress"), config
    )
    expected = [
        (epoch, *split)
        for epoch in range(14)
        for split in (("train", 131), ("test", 66))
    ]
    assert_same_rows(curve_df.select("epoch_no", "split_name", "image_count"), expected)
    assert len(IMAGES) <= rows_read.value <= 4 * len(IMAGES)


def reference_grid_features(pixels):
    """Compute the mean colours and edge strengths of each image quadrant in double precision."""
    channels = (
        np.frombuffer(pixels, np.uint8).reshape(32, 32, 3).transpose(2, 0, 1) / 255
    )
    brightness = channels.sum(axis=0)
    offsets = [(0, 1), (1, 0), (1, 1), (1, -1)]
    edges = [
        abs(brightness - np.roll(brightness, offset, (0, 1))) for offset in offsets
    ]
    return np.reshape([*channels, *edges], (7, 2, 16, 2, 16)).mean(axis=(2, 4)).ravel()


@pytest.mark.usefixtures("as_if_large")
def test_training_features_use_per_epoch_augmentation(spark, tmp_path):
    # Black and white stripes produce the maximum possible edge strength.
    striped_image = (902, "train", 1, bytes([0, 0, 0, 255, 255, 255] * 512))
    data_dir = write_tables(tmp_path, labelled_images=[*IMAGES[:30], striped_image])
    train_df = preparation.filter_training_images(
        read_table(spark, data_dir, "labelled_images")
    )
    epoch_dfs = classifier._iter_augmented_epochs(
        train_df, classifier.TrainingConfig(epochs=13, seed=5)
    )
    for epoch, features_df in zip(range(14), epoch_dfs, strict=True):
        augmented_images = preparation.augment(train_df, 5, epoch).collect()
        for row, image in zip(features_df.collect(), augmented_images, strict=True):
            assert row.label == image.label
            np.testing.assert_allclose(
                row.grid.toArray(), reference_grid_features(image.pixels), atol=1e-12
            )


def test_empty_training_set_yields_uniform_predictions_and_empty_curve(spark, tmp_path):
    data_dir = write_tables(tmp_path, labelled_images=[IMAGES[3], *MALFORMED_IMAGES])
    assert_same_rows(
        queries.trained_predictions(spark, data_dir), [(3, "test", 3, [0.1] * 10, 0)]
    )
    assert queries.classifier_curve(spark, data_dir).isEmpty()


def test_network_confusion_counts_valid_images_per_split(spark, odd_dir):
    scores = to_tuples(queries.network_scores(spark, odd_dir))
    expected = Counter(
        (SPLITS[i], LABELS[i], predicted) for i, _, predicted in scores if i >= 3
    )
    cells = queries.network_confusion(spark, odd_dir).collect()
    assert len(cells) == 200
    assert all(cell.cell_count == expected[cell[:3]] for cell in cells)
