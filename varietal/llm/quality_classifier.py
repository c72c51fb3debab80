"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample. Inference covers every byte of every document and runs
in the scan tasks, without a shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame

from varietal.llm.byte_network import ByteNetwork
from varietal.llm.training import Classifier, fit_classifier

MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 32 << 20,
    steps: int = 500,
    seed: int = 0,
) -> Classifier:
    """Train on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, where 1 means good quality.

    The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total. Null IDs and
    null labels are ignored. If either class is absent, as with empty tables, every text is scored
    with the smoothed positive rate, which is 0.5 when there are no labels.
    """
    fit_fn = partial(ByteNetwork.fit, steps=steps, seed=seed)
    return fit_classifier(docs, labels, fit_fn, max_rows, max_bytes)


def filter_by_quality(
    docs: DataFrame, model: Classifier, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving columns and duplicates.

    Texts are never truncated, and null is scored as an empty string.
    """
    return docs.filter(model.score() >= min_score)
