"""How clips are matched to a transcription model and judged blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MODEL = "voxhen/wav2vec2-xls-cy-en"

# With (?U), Java's \s is Unicode White_Space: besides ASCII blanks it covers
# the no-break space, the ideographic space and the other wide spaces.
_BLANK_PATTERN = r"(?U)^\s*$"


def model_matches(model_col: Column | str, pattern: str) -> Column:
    """``model_name LIKE pattern`` with ``_`` and ``%`` wildcards and case ignored.

    Backslashes in the pattern are literal, as in a LIKE without ESCAPE.
    A NULL model name never matches.
    """
    col = F.col(model_col) if isinstance(model_col, str) else model_col
    literal = pattern.replace("\\", "\\\\")
    return F.coalesce(col.ilike(literal), F.lit(False))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only Unicode white space."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(_BLANK_PATTERN)


def export_base(pattern: str) -> str:
    """File-name stem of a model's exports: the model name with '/' as '_'."""
    return pattern.replace("/", "_")
