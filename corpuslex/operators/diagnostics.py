"""Diagnostic views of a token table: malformed and oversize tokens.

Both are plain filters, so they fuse with the lexing stage and, when the
token table is read from storage, push down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G


def invalid_tokens(tokens: DataFrame) -> DataFrame:
    """Rows of a token table whose class is Invalid."""
    return tokens.where(F.col("token_type") == G.INVALID)


def oversize_tokens(tokens: DataFrame) -> DataFrame:
    """Rows of a token table longer than the 256-byte cap, of any class."""
    return tokens.where(F.col("byte_len") > G.MAX_TOKEN_LEN)
