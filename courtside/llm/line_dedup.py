"""Line-level deduplication: remove lines shared by many documents, in batches, using sorted runs of line hashes.

Lines are split on line feeds and compared by a 128-bit hash after trimming ASCII whitespace and lowercasing ASCII
letters. Whitespace-only lines are never removed.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from courtside.llm.batches import map_texts
from courtside.llm.documents import (
    select_keyed_documents,
    select_keyed_texts,
    text_or_empty,
    bind_once,
)
from courtside.llm.sieve import join_with_bloom_filter
from courtside.llm.sorted_runs import SortedRuns
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import Workspace, materialize

MIN_DOCUMENTS = 10
NUM_BATCHES = 4


def _hash_distinct_lines(text: bytes) -> list[tuple[bytes, list[int]]]:
    line_numbers_by_key = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        line_numbers_by_key[line.strip()].append(line_number)
    return [
        (xxh3_128_digest(key), line_numbers)
        for key, line_numbers in line_numbers_by_key.items()
        if key
    ]


def _explode_line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank line of each document: ``row_key``, ``hash`` and ``line_numbers``."""
    schema = "lines array<struct<hash: binary, line_numbers: array<int>>>"
    hashed_df = map_texts(
        select_keyed_texts(docs),
        lambda texts: [list(map(_hash_distinct_lines, texts))],
        schema,
    )
    return hashed_df.select("row_key", F.inline("lines"))


def _remove_frequent_lines(
    docs: DataFrame, lines_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    matched_df = skew_safe_join(
        lines_df, frequent_df, ["hash"], "left_semi"
    ).withColumn("line_no", F.explode("line_numbers"))
    removals_df = materialize(
        matched_df.groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))
    )
    joined_df = join_with_bloom_filter(
        select_keyed_documents(docs), removals_df, "left"
    )
    text = text_or_empty("document.text")
    dropped = F.col("dropped")

    def filter_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
        )
        return F.transform(line_numbers, lambda line_number: all_lines[line_number])

    cleaned_doc = F.col("document").withField(
        "text", F.array_join(bind_once(F.split(text, "\n"), filter_lines), "\n")
    )
    return joined_df.select(
        F.when(dropped.isNull(), F.col("document"))
        .otherwise(cleaned_doc)
        .alias("document"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every occurrence of each line that appears in at least ``min_documents`` documents.

    Documents are hash-partitioned into ``batches`` and all are added to the sorted runs before any is modified, so
    a line's first occurrences are removed too and the number of batches does not affect the result.

    Returns one row per document: ``document`` (a struct of all input columns with the cleaned text), ``n_lines``
    (the original line count) and ``n_dropped``. Null or empty text counts as one blank line and is left unchanged;
    text with every line removed becomes empty. Every row counts as a document, including duplicates and rows with
    a null id, while a line repeated within a document counts once. Texts are never truncated. Empty input returns
    no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        runs = SortedRuns(docs.sparkSession, workspace.folder(), min_documents)
        lines_df = workspace.save(
            _explode_line_hashes(docs).withColumn(
                "batch", F.pmod(F.hash("row_key"), F.lit(batches))
            )
        )
        for batch in range(batches):
            runs.add(lines_df.filter(F.col("batch") == batch))
        return _remove_frequent_lines(docs, lines_df, workspace.save(runs.frequent()))


def deduplicate_incremental_batch(docs: DataFrame, runs: SortedRuns) -> DataFrame:
    """Remove lines that reached the frequency threshold in earlier batches, then add this batch's lines to ``runs``.

    With a threshold of 1, a line is kept only in its first batch. The output schema matches ``drop_common_lines``.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines_df = workspace.save(_explode_line_hashes(docs))
        cleaned_df = _remove_frequent_lines(
            docs, lines_df, workspace.save(runs.frequent())
        )
        runs.add(lines_df)
        return cleaned_df
