"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and write a token store.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.mixing import apply_mix, word_count
from rowtide.llm.quality import filter_by_quality
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.storage import exists, published, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.train_quality_classifier(spark, docs, sf_dir)
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled copies keep the original document ID."""
    plan = queries.plan_weighted_mix(docs, word_count(F.col("text")))
    return apply_mix(docs, F.array("source"), plan)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write each document copy as token IDs and return its store location and checksum."""
    return queries.store_and_verify(docs, out)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, each writing a Parquet table that the next one reads.

    If ``out`` is set, tables are written under it to ``<stage>/rows`` and the token store to
    ``token_files/store``. A restarted run skips completed stages.
    """
    out = out or scratch_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{out}/{name}"
        if not exists(spark, path):
            with published(spark, path) as staging_dir:
                stage_kwargs = (
                    {"out": f"{staging_dir}/store"} if stage is write_tokens else {}
                )
                stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                    f"{staging_dir}/rows"
                )
        docs = spark.read.parquet(f"{path}/rows")
    return docs
