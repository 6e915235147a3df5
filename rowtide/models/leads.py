"""Lead scoring: predict a new student's enrolment probability from features known at creation."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import WEEK_MS, epoch_ms
from rowtide.operators.changes import source_order
from rowtide.storage import materialize

CONVERTED_STAGE = "enrolled"

_NUM_HASHED_FEATURES = 2**12
# String features are categorical and numeric ones are centred. Missing values get their own weight.
_FEATURE_EXPRESSIONS = {
    "origin": "coalesce(image.origin, '')",
    "stage": "coalesce(image.stage, '')",
    "intent": "if(image.intent BETWEEN 1 AND 5, image.intent - 3, 0)",
    "budget": "if(image.budget > 0, round(log10(image.budget) - 3, 1), 0)",
    "no_intent": "int(image.intent IS NULL)",
    "no_budget": "int(image.budget IS NULL)",
    "no_mobile": "int(image.mobile IS NULL)",
    "no_owner": "int(image.admin_id IS NULL)",
}


def _with_features(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {name: F.expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()}
    )


def find_leads(changes: DataFrame) -> DataFrame:
    """Return each student's first insert with a commit time: ``student_id, created_ms, image``."""
    return (
        changes.filter("op = 'c' AND commit_ms IS NOT NULL")
        .groupBy(F.col("row_id").alias("student_id"))
        .agg(
            F.min_by("commit_ms", source_order()).alias("created_ms"),
            F.min_by("image", source_order()).alias("image"),
        )
    )


def with_conversion_label(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row changes show the student enrolled within a week, else 0."""
    enrolments = changes.filter(F.col("image.stage") == CONVERTED_STAGE).selectExpr(
        "row_id AS student_id", "commit_ms"
    )
    converted_leads = (
        enrolments.join(leads.select("student_id", "created_ms"), "student_id")
        .filter(F.expr("commit_ms - created_ms").between(0, WEEK_MS))
        .selectExpr("student_id", "1D AS label")
        .distinct()
    )
    return leads.join(converted_leads, "student_id", "left").fillna(0, ["label"])


def train_lead_model(
    changes: DataFrame, as_of: datetime, path: str
) -> PipelineModel | None:
    """Fit a logistic regression on changes committed before ``as_of`` and save it to ``path``.

    Uses only leads whose one-week conversion window has closed by then. Returns None unless both
    classes are present.
    """
    history = changes.filter(F.col("commit_ms") < epoch_ms(as_of))
    mature_leads = find_leads(history).filter(
        F.col("created_ms") < epoch_ms(as_of) - WEEK_MS
    )
    labelled = with_conversion_label(materialize(mature_leads), history)
    # Aggregate identical examples into weighted rows so iteration cost does not grow with history.
    examples = materialize(
        _with_features(labelled).groupBy(*_FEATURE_EXPRESSIONS, "label").count()
    )
    if examples.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    Pipeline(stages=[hasher, regression]).fit(examples).save(path)
    # Reload: a freshly fitted model references the SparkSession, which cannot be sent to executors.
    return PipelineModel.load(path)


def score_leads(model: PipelineModel | None, leads: DataFrame) -> DataFrame:
    """Add ``score``, the probability of enrolling within a week, or 0.5 if there is no model."""
    if model is None:
        return leads.withColumn("score", F.lit(0.5))
    # Round for reproducibility: gradient summation order only affects digits far beyond the sixth.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(_with_features(leads)).select(
        *leads.columns, score.alias("score")
    )


def compute_roc_auc(scored_leads: DataFrame, changes: DataFrame) -> float:
    """Return the ROC AUC: the probability that a converted lead outscores an unconverted one."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(with_conversion_label(scored_leads, changes))
