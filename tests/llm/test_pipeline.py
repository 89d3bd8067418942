"""End-to-end tests for the five-stage pipeline, using one injected case per stage plus all edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.scaling.scratch import materialize
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
)
from tests.support import make_dataframe, values

# "blorp" is a placeholder for an offensive word.
TOXIC_DOCUMENTS = [
    (100 + n, f"{random_text(100 + n, 30)} blorp {random_text(n, 5)}", "en")
    for n in range(30)
]
CLEAN_DOCUMENTS = [
    (200 + n, f"{random_text(200 + n, 40)}\nAll rights reserved.", "en")
    for n in range(30)
]
BENCHMARK_ITEM = random_text(999, 15)
INJECTED_DOCUMENTS = [
    (300, random_text(200, 40).upper(), "en"),
    (301, f"{random_text(301, 40)} {BENCHMARK_ITEM}", "en"),
    (302, "you blorp", None),
]


def write_input_tables(spark, directory, docs, labels, items):
    documents(spark, docs).withColumn("n_chars", F.length("text")).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    make_dataframe(spark, BENCHMARK_SCHEMA, items).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    labels = [
        (doc_id, 1, int(doc_id < 200))
        for doc_id, *_ in TOXIC_DOCUMENTS + CLEAN_DOCUMENTS
    ]
    docs = EDGE_CASE_DOCUMENTS + TOXIC_DOCUMENTS + CLEAN_DOCUMENTS + INJECTED_DOCUMENTS
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    ids = [{doc_id for (doc_id,) in values(table, "doc_id")} for table in tables]
    removed_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert removed_ids == [
        {302, *(row[0] for row in TOXIC_DOCUMENTS)},
        set(),
        {2, 3, 300},
        {301},
        set(),
    ]
    cleaned_rows = values(
        tables[2].filter("doc_id = 200"), "text", "n_chars", "document"
    )
    assert cleaned_rows == [(random_text(200, 40), len(random_text(200, 40)), "extra")]
    assert (
        tables[-1].filter(F.length("ids") == 4 * F.col("n_tokens")).count()
        == len(CLEAN_DOCUMENTS) + 7
    )


def test_resume_reruns_incomplete_and_downstream_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    executed_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(doc_id)
            return docs.filter(f"doc_id >= 300 AND doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(299), make_drop_stage(300), make_drop_stage(301)],
    )
    corpus_pipeline.resume(spark, data_dir, str(tmp_path))
    (tmp_path / "without_300/_SUCCESS").unlink()
    assert values(corpus_pipeline.resume(spark, data_dir, str(tmp_path)), "doc_id") == [
        (302,)
    ]
    assert executed_stages == [299, 300, 301, 300, 301]


def test_resume_restarts_when_input_changes(spark, tmp_path, monkeypatch):
    input_counts = []

    def passthrough_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", passthrough_stage)])
    input_dir = write_input_tables(
        spark, tmp_path / "data", CLEAN_DOCUMENTS[:2], [], []
    )
    stages_dir = str(tmp_path / "stages")
    corpus_pipeline.resume(spark, input_dir, stages_dir)
    corpus_pipeline.resume(spark, input_dir, stages_dir)
    assert input_counts == [2]

    make_dataframe(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{input_dir}/benchmark.parquet", mode="append"
    )
    corpus_pipeline.resume(spark, input_dir, stages_dir).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    assert corpus_pipeline.resume(spark, input_dir, stages_dir).count() == 4
    assert input_counts == [2, 2, 4]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
