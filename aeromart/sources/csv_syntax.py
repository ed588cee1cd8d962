"""Column expressions for parsing CSV records, using the same syntax as Python's ``csv`` module.

A quote opens a quoted value only at the start of a field, and quotes inside it are escaped by
doubling. Any other quote, and anything after a closing quote, is literal text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

QUOTE = '"'

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_BARE_FIELD = '(?:[^",][^,]*+)?+'
_WELL_FORMED_FIELD = f'(?>"{_QUOTED_TEXT}"|{_BARE_FIELD})'
_CLOSED_FIELD = f'(?>"{_QUOTED_TEXT}"[^,]*+|{_BARE_FIELD})'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_TEXT})?+[^,\r\n]*+'
_RECORD_IN_FILE = rf"(?:\A\uFEFF)?+(?=[^\r\n])({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"


def records(file_text: Column) -> Column:
    """Extract all records from a file's text, without line endings or any byte-order mark."""
    return regexp_extract_all(file_text, lit(_RECORD_IN_FILE))


def first_record(file_text: Column) -> Column:
    """Extract the first record without scanning the rest of the text."""
    return regexp_extract(file_text, _RECORD_IN_FILE, 1)


def is_well_formed(record: Column) -> Column:
    """Return whether every quoted value has a closing quote at the end of its field."""
    return ~record.contains(QUOTE) | record.rlike(
        rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
    )


def leaves_quote_open(text: Column) -> Column:
    """Return whether text that begins at the start of a field ends inside a quoted value."""
    return text.rlike(rf'\A(?:{_CLOSED_FIELD},)*+"{_QUOTED_TEXT}\z')


def fault(record: Column, fields: Column, num_columns: int) -> Column:
    """Return a record's parse error (bad quoting or wrong field count), or null if it is valid."""
    quote_error = when(leaves_quote_open(record), "unclosed quote").otherwise(
        "stray quote"
    )
    return (
        when(~is_well_formed(record), quote_error)
        .when(array_size(fields) < num_columns, "too few fields")
        .when(array_size(fields) > num_columns, "too many fields")
    )


def parse_fields(record: Column) -> Column:
    """Parse a record, without its line ending, into an array of field values.

    An unclosed quoted value extends to the end of the record.
    """

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
        quoted, suffix = (regexp_extract(field, pattern, group) for group in (1, 2))
        value = concat(replace(quoted, lit(2 * QUOTE), lit(QUOTE)), suffix)
        return when(field.startswith(QUOTE), value).otherwise(field)

    field_pattern = lit(f',((?:"{_QUOTED_TEXT})?+[^,]*+)')
    raw_fields = regexp_extract_all(concat(lit(","), record), field_pattern)
    return when(record.contains(QUOTE), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
