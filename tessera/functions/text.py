"""String, regex and hash expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A USD amount as the people feed writes it: "USD", one blank, digits, an
# optional comma, digits, any one character, digits.  The unescaped dot is
# deliberate: it matches any character, so "USD 1234" matches and "USD 5.00"
# does not (it needs two digits before the dot).
USD_PATTERN = r"USD (\d+),?(\d+).\d+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(delim: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delim)


def token_from_end(text, delim: str, n: int) -> Column:
    """The ``n``-th token from the end after splitting on the literal ``delim``.

    Trailing empty tokens are dropped first (as Java's ``String.split`` does);
    with fewer than ``n`` tokens the first token is returned.  Text without the
    delimiter comes back whole, an empty string gives ``""`` and a string made
    only of delimiters gives NULL.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, f"(?:{_quote(delim)})+\\z", "")
    parts = F.split(trimmed, _quote(delim), -1)
    pick = F.get(parts, F.greatest(F.size(parts) - n, F.lit(0)))
    return F.when(t == "", F.lit("")).when(trimmed == "", F.lit(None).cast("string")).otherwise(pick)


def text_after_last(text, delim: str) -> Column:
    """Text after the last occurrence of ``delim`` (the whole text if absent)."""
    return F.substring_index(_col(text), delim, -1)


def regex_matches(text, pattern: str = USD_PATTERN) -> Column:
    """All non-overlapping whole matches of ``pattern``, left to right (NULL for NULL text)."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def regex_nth_match(text, n: int, pattern: str = USD_PATTERN) -> Column:
    """The whole ``n``-th match (from 0) of ``pattern``; ``""`` if there are fewer; NULL for NULL text."""
    t = _col(text)
    return F.when(t.isNotNull(), F.coalesce(F.get(regex_matches(t, pattern), n), F.lit("")))


def hash_key(*cols, sep: str = "", bits: int = 256) -> Column:
    """Lower-case hex SHA-2 of the columns' text joined by ``sep``; NULL if any input is NULL.

    With the default empty separator ``(1, "11")`` and ``(11, "1")`` collide;
    pass a separator that cannot occur in the values to avoid that.
    """
    parts = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.sha2(F.concat(*parts), bits)


def split_outside_parens(text, delim: str = ",") -> Column:
    """Split on ``delim`` where it is not inside parentheses (``decimal(18,14)`` stays whole)."""
    return F.split(_col(text), f"{_quote(delim)}(?![^()]*\\))", -1)


def declared_names(declared) -> Column:
    """Column names of a ``name type, name type`` list: entries trimmed, name before the first blank."""
    return F.transform(split_outside_parens(declared),
                       lambda e: F.substring_index(F.trim(e), " ", 1))


def file_lines(content) -> Column:
    """A file's lines: split on ``\\n`` with the one empty piece after a final newline dropped."""
    c = _col(content)
    body = F.when(F.endswith(c, F.lit("\n")), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
