"""String normalization for manually entered category names."""

from __future__ import annotations

from loadloom.functions.literals import literal

_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_OUTER_SPACE = literal(rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z")
_CASED_OR_UNCASED_RUN = literal(f"[{_CASED}]++|[^{_CASED}]++")


def strip_space(text: str) -> str:
    """Trim Unicode whitespace, including tabs, non-breaking spaces and full-width spaces."""
    return f"regexp_replace({text}, {_OUTER_SPACE}, '')"


def title_case(text: str) -> str:
    """Capitalise every run of cased letters: '24h hire-a-van' becomes '24H Hire-A-Van'.

    ``initcap`` splits only on spaces, so hyphenated city names would not match in the weather join.
    """
    runs = f"regexp_extract_all({text}, {_CASED_OR_UNCASED_RUN}, 0)"
    return f"array_join(transform({runs}, run -> upper(left(run, 1)) || lower(substr(run, 2))), '')"
