from types import SimpleNamespace

import pytest

from rowtide import rules, storage


def test_read_or_create_text_keeps_first_value(spark, tmp_path):
    texts = [
        storage.read_or_create_text(spark, f"{tmp_path}/a/mark", lambda t=text: t)
        for text in ("é", "x")
    ]
    assert texts == ["é", "é"]


def test_publishing_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "taken").write_text("first")
    with pytest.raises(FileExistsError), storage.published(
        spark, f"{tmp_path}/taken"
    ) as staging_path:
        storage.write_text(spark, staging_path, "second")
    assert (tmp_path / "taken").read_text() == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_load_key_rules_rejects_oversized_table(spark):
    rules_df = spark.range(rules.MAX_RULES + 1).selectExpr(
        "string(id) AS table_name", "'p' AS key_prefix", "'id' AS key_field"
    )
    with pytest.raises(ValueError, match="at most"):
        rules.load_key_rules(rules_df)
