"""An interpretable quality classifier whose model is a set of lookup tables.

Training extracts features from a bounded sample of labelled texts. Scoring is a single pass over
the full texts with no shuffle, and a score depends only on the text.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.additive_model import AdditiveModel, BoostingParams, fit
from rowtide.llm.quality_features import FEATURES, extract_features
from rowtide.llm.tasks import select_id_and_text, map_text_chunks, apply_text_udf
from rowtide.llm.texts import matrix_to_list_array
from rowtide.storage import materialize_with_metrics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the text, joined on ``doc_id``.

    Features are extracted and collected for at most ``max_examples`` examples, sampled by a seeded
    hash of the id. The model does not depend on how the inputs are partitioned.

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. Rows are
    deduplicated, and conflicting labels resolve to 0. With no examples, every text scores 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels, metrics = materialize_with_metrics(valid_labels, rows=F.count("*"))
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    # Downsample by hash first so the exact limit does not collect rows from every partition.
    candidates = valid_labels.filter(
        F.pmod(id_hash, F.lit(max(metrics["rows"], 1))) < max_examples
    )
    sampled_labels = candidates.orderBy(id_hash).limit(max_examples)
    examples = map_text_chunks(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": matrix_to_list_array(extract_features(chunk["text"])),
        },
        "doc_id long, label int, features array<double>",
    )
    table = (
        examples.distinct().orderBy(id_hash, "features").limit(max_examples).toArrow()
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit(np.asfortranarray(features), table["label"].to_numpy(), boosting)


def with_quality_score(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Set ``output_col`` to the predicted probability that each row's text has label 1.

    Every row is scored. Null text is treated as empty, and identical texts get the same score.
    """
    return docs.withColumn(output_col, _predict_quality(docs, model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_quality(docs, model) >= threshold)


def _predict_quality(docs: DataFrame, model: AdditiveModel) -> Column:
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: model.probabilities(extract_features(texts)),
        "double",
    )
