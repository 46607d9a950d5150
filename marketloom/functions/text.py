"""Free-text tokenization for any language with word delimiters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a sequence of letters, combining marks and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++|\p{So}"


def distinct_words(*texts: str) -> Column:
    """Tokenize the text columns into an array of distinct lowercase words, without truncation."""
    # Uppercasing first also normalizes letters with two lowercase forms, such as sharp s (U+00DF) and "ss".
    casefolded = F.lower(F.upper(F.concat_ws(" ", *texts)))
    return F.array_distinct(F.regexp_extract_all(casefolded, F.lit(_WORD_PATTERN), 0))
