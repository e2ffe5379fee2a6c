"""Test that corpus pipeline stages chain correctly and that native operators avoid Python UDFs and cross joins."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length, lit

import corpus_pipeline
from storypulse.llm import queries
from storypulse.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    replace_random_words,
)

ITEM = generate_text("item", 30)
FOOTER = "Subscribe to our newsletter for more stories"
CLEAN = range(60)
JUNK = range(100, 140)
COPY = 200
NEAR_COPY = 201
LEAK = 202


def as_documents(df):
    """Add the remaining columns of the documents schema, with `lang` and `source` set to null."""
    null_string = lit(None).cast("string")
    return df.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": length("text").cast("long"),
        }
    )


def collect_seeded_ids(df):
    return {row.doc_id for row in df.where("doc_id between 0 and 999").collect()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (
            n,
            (
                f"{generate_text(n, 150)}\n{FOOTER}{n % 3 or ''}"
                if n % 2
                else generate_text(n, 60 + 9 * n)
            ),
        )
        for n in CLEAN
    ]
    rows += [(n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in JUNK]
    rows += [
        (COPY, rows[3][1]),
        (NEAR_COPY, replace_random_words(rows[20][1], 0, 2)),
        (LEAK, f"{generate_text(LEAK, 99)} {ITEM}"),
    ]
    tables = {
        "documents": as_documents(documents(spark, rows + edge_case_rows())),
        "labels": spark.createDataFrame(
            [(n, int(n in CLEAN)) for n in [*CLEAN[10:], *JUNK[10:]]],
            "doc_id long, quality int",
        ),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    conflicting_columns = dict.fromkeys(
        ["score", "n_removed", "class_id", "contaminated"], lit("extra")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_columns), folder), name
        )
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(collect_seeded_ids(docs_df) - collect_seeded_ids(output_df))
        docs_df = output_df
    assert removed_ids == [set(JUNK), {COPY}, {NEAR_COPY}, {LEAK}]
    remaining = docs_df.dropna(subset="text").collect()
    assert [row.doc_id for row in remaining if FOOTER in row.text] == [1]
    assert (
        all(row.n_chars == len(row.text) for row in remaining)
        and [row.doc_id for row in remaining].count(9005) == 1
    )


def test_full_pipeline_packs_clean_documents(spark, folder):
    assert collect_seeded_ids(corpus_pipeline.run(spark, folder)) == set(CLEAN)


def test_near_dedup_first_removes_entire_multiline_near_duplicate(spark, folder):
    lines = [generate_text(f"line {n}", 40) for n in range(12)]
    edited_lines = [
        replace_random_words(line, n, n % 2) for n, line in enumerate(lines)
    ]
    docs_df = as_documents(
        documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    )
    for name, stage in corpus_pipeline.NEAR_DEDUP_FIRST_STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
    assert collect_seeded_ids(docs_df) == {1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_stages_after_classifier_preserve_null_blank_and_long_texts(
    spark, folder, name, stage
):
    rows = [row for row in edge_case_rows() if row[0] in (9000, 9001, 9002, 9004)]
    result_df = stage(
        spark, as_documents(documents(spark, rows, ["ids", "piece", "score"])), folder
    )
    if name == "sequence_packing":
        token_counts = dict(result_df.groupBy("doc_id").sum("length").collect())
        assert (
            token_counts[9000] == token_counts[9001] == 1 < token_counts[9002]
            and token_counts[9004] > 30_000
        )
    else:
        assert sorted(result_df.select("doc_id", "text").collect()) == rows


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, as_documents(documents(spark, [])), folder).count() == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.secret_scan,
        queries.license_scan,
        queries.line_dedup,
    ],
)
def test_native_operators_use_no_python_udfs_or_cross_joins(
    spark, folder, query, capsys, monkeypatch
):
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    query(spark, folder).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
