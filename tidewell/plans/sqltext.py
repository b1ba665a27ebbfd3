"""DuckDB spellings of the column rules, for reference SQL next to jobs.

The reference SQL states a job's result independently of Spark; these
helpers spell the shared rules (label canonical form, strict date text)
in DuckDB so every statement uses the identical definition.
"""

from __future__ import annotations

# Same white-space class as tidewell.functions.labels, in RE2 syntax
# (RE2's \s lacks the vertical tab, so it is added).
_WS = r"[\s\x0B\p{Z}\x{1C}-\x{1F}\x{85}]"


def duck_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def duck_title(x: str) -> str:
    ch = f"substr({x}, i, 1)"
    prev = f"substr({x}, i - 1, 1)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"range(1, length({x}) + 1), lambda i: CASE WHEN regexp_matches({ch}, '\\p{{L}}') "
        f"AND (i = 1 OR NOT regexp_matches({prev}, '\\p{{L}}')) THEN upper({ch}) "
        f"ELSE lower({ch}) END), '') END)"
    )


def duck_norm(x: str) -> str:
    """Trim Unicode white space, then title-case."""
    return duck_title(duck_trim(x))


def duck_date(x: str) -> str:
    """DATE for 'YYYY-MM-DD' (optionally ' 00:00:00') naming a real day."""
    t = duck_trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?$') "
            f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE END)")
