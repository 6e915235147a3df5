"""Filter documents by id using semi and anti joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.storage import materialize_with_metrics

# Broadcast up to this many 8-byte ids to avoid shuffling the texts. Larger sets use a regular join.
MAX_BROADCAST_IDS = 4_000_000


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` for a semi or anti join, with a broadcast hint if small enough."""
    ids, metrics = materialize_with_metrics(df.select("doc_id"), rows=F.count("*"))
    return F.broadcast(ids) if metrics["rows"] <= MAX_BROADCAST_IDS else ids


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Rows with a null ``doc_id`` are always kept."""
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
