"""Cleaning of free text and codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    initcap,
    lit,
    regexp_replace,
    replace,
    try_element_at,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_CASED_LETTERS_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
_WORD_BOUNDARY_MARKER = "\t "
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def fill_null(column: Column | str, default: object) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(column, lit(default))


def clean_text(column: str, default: str | None = None) -> Column:
    """Collapse runs of Unicode whitespace and trim; blank text becomes ``default``."""
    return expr(f"coalesce({_clean_text_sql(column)}, {_to_sql_literal(default)})")


def clean_code(column: str, default: str | None = None) -> Column:
    """Clean and upper-case a code so that matching ignores padding and case."""
    return expr(
        f"coalesce(upper({_clean_text_sql(column)}), {_to_sql_literal(default)})"
    )


def title_case(cleaned: Column | str) -> Column:
    """Capitalise every run of cased letters: ``non-binary`` becomes ``Non-Binary``.

    ``initcap`` only treats spaces as word boundaries, so each run is prefixed with a temporary
    marker ending in a space. The marker includes a tab, which cannot occur in cleaned text.
    """
    marked = regexp_replace(
        cleaned, _CASED_LETTERS_PATTERN, f"{_WORD_BOUNDARY_MARKER}$0"
    )
    return replace(initcap(marked), lit(_WORD_BOUNDARY_MARKER))


def map_values(column: Column | str, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up the value in a small literal map, returning null if the key is missing."""
    entries = ", ".join(
        _to_sql_literal(part) for entry in mapping.items() for part in entry
    )
    return try_element_at(expr(f"map({entries})"), column)


def quote_text(text: str) -> str:
    """Quote text as a Spark SQL string literal, also preventing ``${...}`` substitution."""
    return "'" + text.translate(_SQL_ESCAPES) + "'"


def quote_name(name: str) -> str:
    """Quote a table or column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Plans use the expressions above dozens of times. Written as SQL, each takes one call into the
# JVM instead of one per function and literal.
def _clean_text_sql(column: str) -> str:
    return (
        f"nullif(trim(regexp_replace(`{column}`, r'{_WHITESPACE_PATTERN}', ' ')), '')"
    )


def _to_sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return quote_text(value)
    return "NULL" if value is None else str(value)
