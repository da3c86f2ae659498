"""Whole-word tokens that keep the white space after them, so that they rebuild a text exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOUNDARY = r"(?<=\s)(?=\S)"


def tokens(text: Column) -> Column:
    """The text's tokens in order; joined without a separator they give the text again."""
    return F.when(F.length(text) > 0, F.split(text, _BOUNDARY)).otherwise(F.array().cast("array<string>"))


def token_count(text: Column) -> Column:
    """Number of tokens; 0 for a null or empty text."""
    return F.size(tokens(text)).cast("long")
