"""Predefined corpus jobs that run each operator on a full table with this deployment's parameters.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations`` as ``<name>.parquet``.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.additive_model import AdditiveModel
from rowtide.llm.chat import format_chats, extract_loss_text, parse_turns
from rowtide.llm.decontamination import flag_contaminated
from rowtide.llm.mixing import MixPlan, plan_mix, with_mix, word_count
from rowtide.llm.ppm import compute_ppm_scores, train_ppm
from rowtide.llm.quality import train_quality_model, with_quality_score
from rowtide.llm.secret_scan import BASE_RULES, find_secrets
from rowtide.llm.simhash import find_near_duplicate_groups
from rowtide.llm.token_counts import compute_length_histogram, with_suffix_sums
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokenizing import get_tokenizer_path
from rowtide.llm.top_k import quantize, top_inner_products
from rowtide.llm.unigram import train_unigram, compute_unigram_scores
from rowtide.llm.unit_tables import DOCUMENT_KEY_COLUMNS
from rowtide.storage import materialize, scratch_folder

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train a quality classifier on four of five label folds, holding out the fifth."""
    return train_quality_model(
        docs, table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = table(spark, data_dir, "documents")
    return with_quality_score(
        docs.select("doc_id", "text"), train_quality_classifier(spark, docs, data_dir)
    ).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def plan_weighted_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan a mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""

    def assign_weights(sources: Sequence[str | None]) -> dict:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(
        docs, F.array("source"), size, assign_weights, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    )
    plan = plan_weighted_mix(doc_sizes, F.col("size"))
    targets = plan.sources.withColumnRenamed("source", "planned")
    return (
        with_mix(doc_sizes, F.array("source"), plan)
        .join(targets, F.expr("source <=> planned"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * cardinality(taken_for) AS taken",
            "source",
            "cardinality(taken_for) AS copies",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    docs = table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def store_and_verify(docs: DataFrame, out: str | None = None) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    store_path = out or f"{scratch_folder(spark, 'output')}/tokens"
    write_token_files(docs, store_path, get_tokenizer_path(TOKENIZER), END_ID)
    return read_token_files(spark, store_path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to a random-access token store and verify it by reading it back."""
    return store_and_verify(table(spark, data_dir, "documents"), out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vectors with the highest inner products for every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


# Equivalent brute-force DuckDB query. Assumes all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NEIGHBOURS}
"""


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with its loss mask spans."""
    return format_chats(table(spark, data_dir, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training text, then hash the turns and loss text parsed from it.

    SHA-256 digests cannot be merged, so unlike the formatting, this check collects all parts of a
    split conversation into one row. Unsplit conversations are hashed in the task that formats them.
    """
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = F.struct(
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, spans).alias("loss"),
    )
    lines_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    parts = (
        format_chats(turns)
        .select("*", F.inline(F.array(parsed)))
        .withColumn("n_turns", F.size("turns").cast("long"))
        .withColumn("lines", F.expr(lines_sql))
        .withColumn("formatted_chars", F.length(formatted).cast("long"))
    )
    reassembled = (
        parts.filter("is_split")
        .groupBy("conv_id")
        .agg(
            F.expr("sum(n_turns) AS n_turns"),
            F.expr(
                "array_join(sort_array(collect_list(struct(part, lines))).lines, '') AS lines"
            ),
            F.expr(
                "array_join(sort_array(collect_list(struct(part, loss))).loss, '') AS loss"
            ),
            F.expr("sum(formatted_chars) AS formatted_chars"),
        )
    )
    return reassembled.union(
        parts.filter("NOT is_split").select(reassembled.columns)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of secrets in each document, with counts and a digest for the base rules."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six of seven folds."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    train_docs = docs.filter(~is_held_out)
    unigram = train_unigram(train_docs)
    unigram_scores = compute_unigram_scores(docs, unigram).withColumnRenamed(
        "score", "base_score"
    )
    return unigram_scores.join(
        compute_ppm_scores(docs, train_ppm(train_docs)), list(DOCUMENT_KEY_COLUMNS)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark)


def token_length_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the yield per length limit."""
    docs = table(spark, data_dir, "documents")
    return with_suffix_sums(
        compute_length_histogram(docs, get_tokenizer_path(TOKENIZER))
    )
