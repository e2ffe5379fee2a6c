"""Tests for tables, CSV directories, upserts and the shared scratch directory. The malformed CSV is synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from storypulse.errors import MissingInputError, SchemaError
from storypulse.sources import files
from storypulse.sources.schemas import FEATURES
from storypulse.sources.scratch import new_scratch_path, get_checkpoint_dir
from storypulse.sources.tables import read_table, write_table


def test_missing_column_or_type_mismatch_raises_schema_error(
    spark, odd_tables, tmp_path
):
    write_table(
        odd_tables["post_features"].drop("hour").withColumn("year", lit("2020")),
        tmp_path,
    )
    with pytest.raises(SchemaError, match="year is string, not int; hour is missing"):
        read_table(spark, tmp_path, FEATURES)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), location)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub with no checkpoint directory set on its context."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(cluster_session, "work").startswith("hdfs:///shared/work-")


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_dir(make_stub_session("local[8]", {})).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"edges": [1, ')
    with pytest.raises(MissingInputError, match="not completely written"):
        files.read_json(spark, tmp_path / "cut.json", "the edges")
