"""Document quality classifier that uses an additive model over text-only features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.additive_model import AdditiveModel, BoostingConfig, fit
from jobmart.llm.batches import split_batches
from jobmart.llm.columns import get_id_type, select_id_and_text, named
from jobmart.llm.text_features import FEATURES, measure
from jobmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by smallest id hash.

    ``max_rows`` also bounds all broadcast and collected data. Features are extracted on the executors,
    so texts are never shuffled or collected.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. An id with
    conflicting labels gets the label 0.5. Null texts are treated as empty, and duplicate rows count once.
    Without any labelled documents, the model always predicts 0.5.
    """
    sampled_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("double").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.expr("(min(label) + max(label)) / 2 AS label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = dict(zip(FEATURES, measure(batch["text"]).T.copy(), strict=True))
            yield pa.record_batch(
                {"key": batch["key"], "label": batch["label"], **features}
            )

    examples = (
        select_id_and_text(docs, id_col, text_col)
        .join(F.broadcast(sampled_labels), "id")
        .select(F.xxhash64("id", "text").alias("key"), "label", "text")
        .mapInArrow(
            extract_features,
            ", ".join(
                ["key long", *(f"{name} double" for name in ("label", *FEATURES))]
            ),
        )
        .distinct()
        .orderBy("key")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return fit(feature_matrix, examples["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its full text is high quality.

    Null texts are scored as empty. Rows are scored independently without a shuffle: duplicates and
    null ids are preserved, and empty input gives empty output. Other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"id": batch["id"], "score": model.probability(measure(batch["text"]))}
            )

    schema = f"id {get_id_type(docs, id_col)}, score double"
    scored = select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_batches, schema
    )
    return scored.withColumnRenamed("id", id_col)
