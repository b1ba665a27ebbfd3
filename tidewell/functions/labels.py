"""Canonical text labels.

Raw labels arrive with random case and stray white space (spaces, tabs,
no-break spaces) at either end.  Canonical form: strip every Unicode white
space character at both ends, keep inner spaces, then title-case so that a
letter starting the string or following any non-letter is upper case and
every other letter lower case ('zelen-hora' -> 'Zelen-Hora').
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters treated as white space at the ends of a label: Java's \s,
# the Unicode separators (\p{Z}, which include the no-break space), the
# information separators U+001C..U+001F and NEXT LINE U+0085.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# Split points: just before a letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def title_case(c: Column | str) -> Column:
    """Upper-case letters at a word start, lower-case all other letters.

    A word starts at the beginning of the string or at a letter preceded by
    a non-letter.  The string is cut at those points; each piece then has
    its first character upper-cased and the rest lower-cased.
    """
    pieces = F.split(_col(c), _WORD_START)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2)))),
    )
    return F.array_join(cased, "")


def normalize_label(c: Column | str) -> Column:
    """Trimmed, title-cased label; NULL stays NULL, blank becomes ''."""
    return title_case(trim_unicode(c))
