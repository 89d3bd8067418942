"""Apply Python functions to texts in Arrow batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.llm.documents import text_or_empty
from courtside.scaling.workers import ship_library

BATCH_BYTES = 1 << 19

# Takes UTF-8 encoded texts and returns columns, each with one value per text.
TextFunction = Callable[[list[bytes]], Sequence[Sequence]]

Word = TypeVar("Word")
Result = TypeVar("Result")


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges totalling about ``target_size``; only a range's last item can overshoot it."""
    range_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def get_arrow_schema(spark: SparkSession, schema: StructType) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema that the session expects."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def map_texts(
    df: DataFrame,
    function: TextFunction,
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns from ``function``, without a shuffle. Null is treated as empty."""
    ship_library(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = get_arrow_schema(df.sparkSession, schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                chunk = batch.slice(start, stop - start)
                columns = [
                    *chunk.drop_columns("text").columns,
                    *function(chunk["text"].to_pylist()),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.withColumn("text", text_or_empty().cast("binary")).mapInArrow(
        map_batches, schema
    )


class WordEncodingCache(Generic[Word, Result]):
    """A per-word cache of batch encoder results, cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[Word]], Iterable[Result]],
        max_bytes: int = 48 << 20,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._bytes = 0
        self._known: dict[Word, Result] = {}

    def results(self, texts: list[list[Word]]) -> list[list[Result]]:
        """Return the encoding of every word in each text, encoding only cache misses."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        cache_misses = list(set().union(*texts).difference(self._known))
        if cache_misses:
            self._known.update(
                zip(cache_misses, self._encode(cache_misses), strict=True)
            )
            # Each entry has about 100 bytes of overhead in addition to the word itself.
            self._bytes += 100 * len(cache_misses) + sum(map(len, cache_misses))
        return [list(map(self._known.__getitem__, words)) for words in texts]
