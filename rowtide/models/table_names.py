"""Predict the source table from a row image, so that records without a table name can be keyed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.keys import entity_key, with_business_key
from rowtide.rules import KeyRules
from rowtide.storage import materialize

_NUM_HASHED_FEATURES = 2**12


def is_table_name_missing() -> Column:
    return F.expr("coalesce(source.table, '') = ''")


def with_field_names(parsed: DataFrame) -> DataFrame:
    """Add ``members``, the sorted names of non-null image fields, and drop records with none."""
    field_names = F.expr(
        "sort_array(map_keys(map_filter(image, (name, text) -> text IS NOT NULL)))"
    )
    return parsed.withColumn("members", field_names).filter("size(members) > 0")


def train_table_model(examples: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes to predict ``table_name`` from ``members``. Return None for empty input.

    Each table has few distinct field sets, so identical examples are aggregated and weighted by
    their count. Sums of counts are exact, which makes training deterministic.
    """
    weighted_examples = materialize(examples.groupBy("table_name", "members").count())
    if weighted_examples.isEmpty():
        return None
    label_indexer = StringIndexer(
        inputCol="table_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(weighted_examples)
    stages = [
        HashingTF(
            inputCol="members", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
        NaiveBayes(weightCol="count", smoothing=0.001),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_table",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(weighted_examples))


def predict_tables(model: PipelineModel | None, records: DataFrame) -> DataFrame:
    """Add ``predicted_table`` and ``confidence`` from ``members``; both null without a model."""
    if model is None:
        return records.selectExpr(
            "*", "string(NULL) AS predicted_table", "double(NULL) AS confidence"
        )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return model.transform(records).select(
        *records.columns, "predicted_table", confidence.alias("confidence")
    )


def repair_keys(
    model: PipelineModel | None,
    parsed: DataFrame,
    rules: KeyRules,
    min_confidence: float,
) -> DataFrame:
    """Return records that lack a table name, with their ``msg_key`` and a ``repaired_key``.

    The repaired key is the entity key computed using ``predicted_table``. It is null if there is
    no model or the confidence is below ``min_confidence``.
    """
    missing_table_records = with_field_names(parsed.filter(is_table_name_missing()))
    predictions = predict_tables(model, with_business_key(missing_table_records, rules))
    return predictions.withColumn(
        "source", F.expr("struct(predicted_table AS table)")
    ).select(
        "log_offset",
        "msg_key",
        "predicted_table",
        "confidence",
        F.when(F.col("confidence") >= min_confidence, entity_key(rules)).alias(
            "repaired_key"
        ),
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``records`` and the ``accuracy`` against ``table_name``."""
    return predictions.selectExpr(
        "count(*) AS records", "avg(int(predicted_table <=> table_name)) AS accuracy"
    )
