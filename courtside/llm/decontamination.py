"""Detect benchmark contamination in training documents: winnow both, join on fingerprints, and extend each match.

Each fingerprint carries enough surrounding words to cover every window that selected it. Matches are extended and
verified against that context, so the result is exact and the documents are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.batches import map_texts
from courtside.llm.bloom import collect_bitmap
from courtside.llm.documents import filter_by_row_keys, select_keyed_texts
from courtside.llm.winnowing import winnow
from courtside.llm.words import CASE_FOLDED_WORD_TABLE, find_words
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# A bitmap prefilter drops fingerprints that cannot be in the benchmark before the join. It is capped at 32 MB; a
# larger benchmark only raises the false positive rate.
_PREFILTER_BITS_PER_FINGERPRINT = 1 << 10
_MAX_PREFILTER_BITS = 1 << 28

_SEEDS_SCHEMA = "n_words long, seeds array<struct<width: int, fingerprint: long, at: long, before: binary, onward: binary>>"


@dataclass(frozen=True)
class _SeedExtractor:
    """Compute each text's word count and its seeds for every window size in ``widths``.

    A seed holds a fingerprint, its word offset (``at``), the preceding words in reverse order (``before``) and the
    words starting at that offset (``onward``). A window narrower than ``full_width`` represents an entire short
    benchmark item and is treated as a single n-gram.
    """

    full_width: int
    gram: int
    widths: Sequence[int]
    sieve: bytes | None = None

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple]]]:
        words = find_words(texts, CASE_FOLDED_WORD_TABLE)
        hashes = words.hashes()
        text_indices = words.text_numbers()
        word_counts = np.diff(words.bounds)
        seeds = [[] for _ in texts]
        for width in self.widths:
            ngram_size = self.gram if width == self.full_width else width
            positions, fingerprints = winnow(hashes, text_indices, width, ngram_size)
            if self.sieve is None:
                keep_mask = (
                    np.minimum(word_counts[text_indices[positions]], self.full_width)
                    == width
                )
            else:
                bits = fingerprints % (8 * len(self.sieve))
                keep_mask = (
                    np.frombuffer(self.sieve, np.uint8)[bits >> 3] >> (bits & 7) & 1
                ).astype(bool)
            for position, fingerprint in zip(
                positions[keep_mask].tolist(), fingerprints[keep_mask].tolist()
            ):
                text_index = text_indices[position]
                start, stop = words.bounds[text_index : text_index + 2].tolist()
                left_context = b" ".join(
                    reversed(
                        words.phrase(
                            max(start, position - width + ngram_size), position
                        )
                    )
                )
                right_context = b" ".join(
                    words.phrase(position, min(stop, position + width))
                )
                seeds[text_index].append(
                    (width, fingerprint, position - start, left_context, right_context)
                )
        return word_counts, seeds


def _common_prefix_word_count(left_col: str, right_col: str) -> Column:
    """Count the words in the longest common prefix of two phrase columns."""
    left, right = (
        F.split(F.col(col_name).cast("string"), " ")
        for col_name in (left_col, right_col)
    )
    matches = F.zip_with(
        left,
        right,
        lambda left_word, right_word: left_word.eqNullSafe(right_word)
        & (left_word != ""),
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _extend_seed_matches(seeded_docs: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return ``row_key``, ``item_id`` and the word span ``start:end`` of each match at least one window long."""
    doc_seeds = seeded_docs.select("row_key", F.inline("seeds"))
    benchmark_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    spans = skew_safe_join(
        doc_seeds, benchmark_seeds, ["fingerprint", "width"]
    ).withColumns(
        {
            "start": F.col("at") - _common_prefix_word_count("before", "item_before"),
            "end": F.col("at") + _common_prefix_word_count("onward", "item_onward"),
        }
    )
    return (
        spans.filter("end - start >= width")
        .select("row_key", "item_id", "start", "end")
        .distinct()
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint ``spans`` and collect the matching ``item_ids``."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end", "item_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = matches.withColumn(
        "after_gap", F.col("start") > prev_max_end
    ).withColumn("span", F.count_if("after_gap").over(window_spec))
    spans = with_span_ids.groupBy("row_key", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_set("item_id").alias("item_ids"),
    )
    return spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Flag every document word that is part of a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; an item shorter than ``window`` is treated as one window.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The n-gram size ``gram``
    affects only performance.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matched ``spans`` as
    zero-based word ranges ``start:end``, the sorted distinct ``item_ids``, and ``row_key``. Null or empty texts have
    no words, and long texts are never truncated. Duplicate documents produce duplicate rows, while duplicate items
    count once. An item with a null id flags words but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    item_extractor = _SeedExtractor(window, gram, range(1, window + 1))
    items = map_texts(
        benchmark.select("item_id", "text"), item_extractor, _SEEDS_SCHEMA
    )
    item_seeds = materialize(
        items.select("item_id", F.inline("seeds")).drop("at").distinct()
    )

    seed_counts = dict(item_seeds.groupBy("width").count().collect())
    num_bits = min(
        _MAX_PREFILTER_BITS,
        _PREFILTER_BITS_PER_FINGERPRINT * max(1, sum(seed_counts.values())),
    )
    prefilter = collect_bitmap(item_seeds, F.col("fingerprint") % num_bits, num_bits)
    doc_extractor = docs.sparkSession.sparkContext.broadcast(
        replace(item_extractor, widths=sorted(seed_counts), sieve=prefilter)
    )
    seeded_docs = materialize(
        map_texts(
            select_keyed_texts(docs),
            lambda texts: doc_extractor.value(texts),
            _SEEDS_SCHEMA,
        )
    )

    spans = F.coalesce("spans", F.array())
    n_hit = F.reduce(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    matches = _merge_match_spans(_extend_seed_matches(seeded_docs, item_seeds))
    return skew_safe_join(
        seeded_docs.drop("seeds"), matches, ["row_key"], "left"
    ).select(
        "row_key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        (n_hit > 0).alias("contaminated"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    contamination = find_contamination(
        docs, benchmark, window, min(NGRAM_WORDS, window)
    )
    return filter_by_row_keys(docs, contamination.filter("contaminated"), "left_anti")
