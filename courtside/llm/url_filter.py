"""URL allowlist and blocklist filtering, using Bloom filter cascades instead of a join with the rules.

A rule's key is its host concatenated with its path. A URL has one candidate key per distinct rule shape, defined by
the host suffix length in labels and the path prefix length in characters. The candidate keys of all pages form the
universe over which the cascades are exact.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.bloom import (
    MAX_CASCADE_BITS,
    BloomFilterCascade,
    CascadeTooLargeError,
    build_cascade,
)
from courtside.llm.documents import ascii_lower, text_or_empty
from courtside.llm.urls import url_host, url_path
from courtside.scaling.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = host.rlike("^[^/?#]+$") & ((path == "") | path.startswith("/"))
    return rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build the rule keys that could match a row's ``host`` and ``path``, longest host first."""
    shapes = sorted(
        map(tuple, rules.select("labels", "path_length").distinct().collect()),
        reverse=True,
    )
    keys = F.transform(
        F.lit([list(shape) for shape in shapes]).cast("array<array<int>>"),
        lambda shape: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
    return F.array_distinct(keys)


def _longest_key(keys: Column) -> Column:
    """Return the longest key (the first on a tie), or null if the array is empty."""
    return F.reduce(
        keys,
        F.get(keys, 0),
        lambda acc, key: F.when(F.length(key) > F.length(acc), key).otherwise(acc),
    )


def _build_cascade_shards(
    rules: DataFrame, universe: DataFrame, max_bits: int, depth: int = 0
) -> Iterator[tuple[BloomFilterCascade, BloomFilterCascade]]:
    """Yield cascade pairs (all rule keys, blocked keys), sharding the rules recursively to fit ``max_bits``."""
    try:
        rule_filter = build_cascade(rules, universe, max_bits)
        block_filter = build_cascade(
            rules.filter(F.col("verdict") == BLOCK), rules, max_bits
        )
    except CascadeTooLargeError as exc:
        if rules.select("key").distinct().count() == 1:
            raise
        # Double the size estimate to allow for the cascade levels that were not built.
        num_shards = math.ceil(2 * exc.bits / max_bits)
        shard_col = F.pmod(F.hash(F.lit(depth), "key"), F.lit(num_shards))
        for shard_id in range(num_shards):
            yield from _build_cascade_shards(
                rules.filter(shard_col == shard_id), universe, max_bits, depth + 1
            )
    else:
        yield rule_filter, block_filter


def _apply_shard(
    verdicts: DataFrame,
    candidates: Column,
    rule_filter: BloomFilterCascade,
    block_filter: BloomFilterCascade,
) -> DataFrame:
    """Update each page's ``rule`` and ``verdict`` if this shard has a higher-priority matching rule."""
    rule, best = F.col("rule"), F.col("best")
    matches = F.filter(
        candidates, lambda key: key.eqNullSafe(rule) | rule_filter.contains(key)
    )
    verdict = (
        F.when(best.eqNullSafe(rule), F.col("verdict"))
        .when(block_filter.contains(best), BLOCK)
        .otherwise(ALLOW)
    )
    return (
        verdicts.withColumn("best", _longest_key(matches))
        .withColumns({"rule": best, "verdict": verdict})
        .drop("best")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bits: int = MAX_CASCADE_BITS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` (or null) and the ``verdict`` for each page.

    ``rules`` contains ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the
    longer host; a rule with conflicting verdicts blocks. Null paths are treated as empty, and rules missing a host or
    verdict are ignored. Unmatched pages get ``default``, as do URLs that are null or lack ``://``, whose host and
    path are empty. Duplicate pages are preserved, and empty input returns no rows.

    Pages are neither joined nor shuffled. Each cascade is capped at ``max_bits``. Larger rule sets are sharded and
    applied in one pass over the URLs per shard, with the same result.
    """
    valid_rules = _prepare_rules(rules)
    parsed_urls = pages.select(
        "page_id", url_host().alias("host"), url_path().alias("path")
    )
    candidates = _candidate_keys(valid_rules)
    shards = _build_cascade_shards(
        valid_rules, parsed_urls.select(F.explode(candidates).alias("key")), max_bits
    )

    default_verdicts = parsed_urls.withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    )
    verdicts, shard = default_verdicts, next(shards)
    with Workspace(pages.sparkSession, keep=1) as workspace:
        for next_shard in shards:
            verdicts, shard = (
                workspace.save(_apply_shard(verdicts, candidates, *shard)),
                next_shard,
            )
        return _apply_shard(
            verdicts if verdicts is default_verdicts else materialize(verdicts),
            candidates,
            *shard
        )
