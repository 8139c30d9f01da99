"""Word splitting rules as Column expressions.

Three tokenisers are in use by the word-count jobs:

* :func:`words` - maximal runs of non-white-space characters, where any
  Unicode white space separates. Null and blank lines give no word.
* :func:`space_tokens` - split at every single space only, dropping empty
  tokens; tabs stay inside words.
* :func:`line_splitter_tokens` - split at every single ASCII white-space
  character, keeping empty tokens between adjacent separators and a
  leading one, dropping trailing empties (the classic line-splitter
  behaviour: an empty line gives one empty token, a line of separators
  none).

All run inside the JVM (``split`` with a regex plus higher-order array
functions), so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one Unicode white-space character.
UNICODE_SPACE = r"(?U)\s"
# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def words(line: Column) -> Column:
    """Array of maximal non-white-space runs; empty for null or blank lines."""
    parts = F.split(line, UNICODE_SPACE + "+", -1)
    return F.coalesce(
        F.filter(parts, lambda w: F.length(w) > 0), F.array().cast("array<string>")
    )


def space_tokens(line: Column) -> Column:
    """Tokens between single spaces, empty ones dropped."""
    parts = F.split(line, " ", -1)
    return F.coalesce(
        F.filter(parts, lambda w: F.length(w) > 0), F.array().cast("array<string>")
    )


def line_splitter_tokens(line: Column) -> Column:
    """Split at every single ASCII white-space character.

    Empty tokens between separators and a leading empty token are kept;
    trailing empty tokens are removed. The empty line gives ``[""]``.
    """
    parts = F.split(line, ASCII_SPACE, -1)
    # Position (1-based) of the last non-empty token, 0 when there is none.
    from_end = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    trimmed = F.slice(parts, 1, keep)
    return F.when(line == "", F.array(F.lit(""))).otherwise(trimmed)
