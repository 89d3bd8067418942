"""Tests for line-level deduplication and the sorted runs that store line counts."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from courtside.llm.line_dedup import deduplicate_incremental_batch, drop_common_lines
from courtside.llm.sorted_runs import SortedRuns
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, in_order
from tests.support import get_executed_plan, values

RESULT_COLUMNS = ("document.doc_id", "document.text", "n_lines", "n_dropped")


def reference_line_dedup(rows, min_documents):
    def normalize_line(line):
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for _, text, *_ in rows
        for key in set(map(normalize_line, (text or "").split("\n")))
        if key
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize_line(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def hashes(spark, *byte_values):
    return spark.createDataFrame(
        [(bytes([value]),) for value in byte_values], "hash binary"
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_cases_and_random_lines_match_reference_for_any_batch_count(
    spark, batches
):
    rng = Random(6)
    lines = [
        "",
        " \r",
        "É",
        "é",
        "\u00a0x",
        "x",
        *(f"{pad}Line {n}{pad}" for n in range(60) for pad in ("", "\t\x0b")),
    ]
    rows = [
        (100 + n, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for n in range(60)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (20, "again\n" * 9),
        (21, LONG_TEXT.replace(" ", "\nLINE 7\n")),
        *[(22, "line 7")] * 3,
    ]
    deduplicated = drop_common_lines(
        documents(spark, rows), min_documents=3, batches=batches
    )
    assert values(deduplicated, *RESULT_COLUMNS) == in_order(
        reference_line_dedup(rows, 3)
    )
    assert values(deduplicated.select("document.n_lines").distinct()) == [("extra",)]


def test_no_documents(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_runs_compact_by_level_and_recover_from_incomplete_compaction(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), threshold=3, fanout=2, buckets=2)
    runs.add(hashes(spark, 1, 1, 1, 2, *range(10, 40)))
    runs.add(hashes(spark, 1, 2, 3))
    assert runs.live_runs() == [(1, 0)]
    assert values(spark.read.parquet(f"{tmp_path}/level-0/run-1"), "hash") == [
        (b"\2",),
        (b"\3",),
    ]

    (tmp_path / "level-1/run-0/_SUCCESS").unlink()
    runs = SortedRuns(spark, str(tmp_path), threshold=3, fanout=2)
    for byte_values in [(2,), (3, 4), (3,)]:
        runs.add(hashes(spark, *byte_values))
    assert runs.live_runs() == [(2, 0), (0, 4)]
    assert values(runs.frequent()) == [(b"\1",), (b"\2",), (b"\3",)]
    for bucket_file in (tmp_path / "level-2/run-0").glob("*.parquet"):
        stored_hashes = pq.read_table(bucket_file)["hash"].to_pylist()
        assert stored_hashes == sorted(set(stored_hashes))

    assert "Exchange" not in get_executed_plan(runs.frequent())
    plan = get_executed_plan(runs.unsettled(hashes(spark, 9).repartition(2, "hash")))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    with pytest.raises(ValueError, match="other settings"):
        SortedRuns(spark, str(tmp_path), threshold=4, fanout=2)


def test_incremental_dedup_drops_lines_seen_in_earlier_batches(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), threshold=1)
    first_batch = deduplicate_incremental_batch(documents(spark, [(1, "a\nb")]), runs)
    second_batch = deduplicate_incremental_batch(
        documents(spark, [(2, "B\nc\n")]), runs
    )
    assert values(first_batch.union(second_batch), *RESULT_COLUMNS) == [
        (1, "a\nb", 2, 0),
        (2, "c\n", 3, 1),
    ]
