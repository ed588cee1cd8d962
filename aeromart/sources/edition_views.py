"""SQL builders for atomically swapping multiple tables with one catalog statement.

A single view unions the current version of every table, each with its own branch and struct column.
The public table names are static views that select the matching branch. Spark's optimizer prunes
the other branches and the struct, so a query scans only the table it references, with partition
pruning, filter pushdown and bucketing intact. Spark also resolves a view only once per query,
so a multi-table query sees a consistent version even during a swap.
"""

from collections.abc import Mapping

from aeromart.functions.text import quote_name, quote_text

CURRENT_VERSION_VIEW = "current_edition"

_TABLE_NAME_COLUMN = "table_name"


def build_version_query(queries: Mapping[str, str]) -> str:
    """Build the version view's query from a mapping of public table names to source queries."""

    def build_branch(table: str) -> str:
        columns = [
            f"{'struct(*)' if n == table else 'NULL'} AS {quote_name(n)}"
            for n in queries
        ]
        return f"SELECT {quote_text(table)} AS {_TABLE_NAME_COLUMN}, {', '.join(columns)} FROM ({queries[table]})"

    return " UNION ALL ".join(map(build_branch, queries))


def build_table_query(version_view: str, table: str) -> str:
    return f"SELECT {quote_name(table)}.* FROM {version_view} WHERE {_TABLE_NAME_COLUMN} = {quote_text(table)}"


def build_unpublished_query(source_query: str, table: str) -> str:
    """Build a placeholder query with the source's schema that fails instead of appearing empty."""
    error_message = quote_text(f"{table} has not been published yet.")
    return f"SELECT * FROM ({source_query}) WHERE raise_error({error_message}) IS NULL"
