"""Text helpers built from Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: spaces, tabs, carriage returns, line feeds and other controls.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(CONTROL_CHARS))


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each maximal invalid byte sequence becomes U+FFFD instead of failing."""
    return F.make_valid_utf8(binary.cast("string"))


def has_bad_bytes(binary: Column) -> Column:
    """True when the bytes are not valid UTF-8, so decoding replaced something."""
    return ~F.is_valid_utf8(binary.cast("string"))


def strip_line_ends(col: Column) -> Column:
    """Remove trailing carriage returns and line feeds, keeping everything else."""
    return F.regexp_replace(col, r"[\r\n]+$", "")


def path_without_query(path: Column) -> Column:
    """The request path up to, not including, the first ``?``; case and encoding kept, null stays null."""
    return F.split(path, r"\?", 2).getItem(0)


def endpoint(path: Column) -> Column:
    """The path without its query and with ``{id}`` for each piece of digits only; ``-`` for a null path.

    Requests for different items of one kind so count as one endpoint.
    """
    return F.coalesce(F.regexp_replace(path_without_query(path), "(?<![^/])[0-9]+(?![^/])", "{id}"), F.lit("-"))
