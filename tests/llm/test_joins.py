from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm import joins
from rowtide.llm.joins import skew_safe_join


@pytest.fixture
def skewed(spark):
    """A third of the rows share join key 0; some keys are null, unmatched or duplicated in the lookup."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 500 END AS key"
    return spark.range(3000).selectExpr("id", key_expr), spark.range(450).selectExpr(
        "id % 400 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_distributes_hot_key_and_preserves_join_result(
    skewed, how, monkeypatch, setting
):
    skewed_df, lookup_df = skewed
    expected = Counter(map(tuple, skewed_df.join(lookup_df, "key", how).collect()))
    assert (
        Counter(map(tuple, skew_safe_join(skewed_df, lookup_df, "key", how).collect()))
        == expected
    )

    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "16")
    actual = (
        skew_safe_join(skewed_df, lookup_df, "key", how)
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == expected
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 8
