"""Lenient URL parsing, with no validation, decoding or trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.documents import ascii_lower, text_or_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(col_name: str = "url") -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(text_or_empty(col_name), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(col_name: str = "url") -> Column:
    """Extract the path, between the host and ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(text_or_empty(col_name), _HOST_AND_PATH_PATTERN, 2)
