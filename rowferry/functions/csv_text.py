"""Column expressions to decode, parse and format CSV text with a per-row dialect.

Spark's CSV reader supports only one dialect per scan. Each incoming file can have its own dialect, so these
expressions take the encoding and delimiter as columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    try_validate_utf8,
    when,
)

ENCODINGS = ("utf-8", "iso-8859-1")
NULL_MARKER = "\\N"

# A field is an optional quoted part followed by anything except the delimiter (DELIM) or a line terminator.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^DELIM\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:DELIM{_FIELD})*+)(?:\r?\n|\z)"
_DELIMITED_FIELD = rf"DELIM({_FIELD})"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes to a string, defaulting to UTF-8. Return null for invalid bytes or an unsupported encoding."""
    return when(
        encoding.isNull() | (encoding == "utf-8"),
        try_validate_utf8(content.cast("string")),
    ).when(encoding == "iso-8859-1", decode(content, "ISO-8859-1"))


def is_delimiter(delimiter: Column) -> Column:
    """Check whether `delimiter` is a single character other than a double quote or line break."""
    return (length(delimiter) == 1) & ~delimiter.isin('"', "\r", "\n")


def split_records(text: Column, delimiter: Column) -> Column:
    """Split CSV text into non-empty records without line terminators. Quoted line breaks do not end a record."""
    return array_remove(
        regexp_extract_all(text, _with_delimiter(_RECORD, delimiter), 1), ""
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into raw fields with quotes intact. Call `unquote` on the fields whose values are needed."""
    return regexp_extract_all(
        concat(delimiter, record), _with_delimiter(_DELIMITED_FIELD, delimiter), 1
    )


def unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)


def format_csv_line(
    values: Sequence[Column], null_marker: str = NULL_MARKER, quote_marker: bool = False
) -> Column:
    """Format the values as a comma-separated line with minimal quoting.

    With `quote_marker`, strings equal to the null marker are also quoted, for loaders that read a quoted marker as text.
    """

    def format_field(value: Column) -> Column:
        text = value.cast("string")
        needs_quoting = text.rlike(r'[,"\r\n]')
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return (
            when(text.isNull(), null_marker)
            .when(
                (
                    needs_quoting | (text == null_marker)
                    if quote_marker
                    else needs_quoting
                ),
                quoted,
            )
            .otherwise(text)
        )

    return concat_ws(",", *map(format_field, values))


def marker_collisions(
    values: Sequence[Column], null_marker: str = NULL_MARKER
) -> Column:
    """Count the values that equal the null marker and would therefore be loaded as null."""
    return sum((value.eqNullSafe(null_marker).cast("int") for value in values), lit(0))


def _with_delimiter(pattern: str, delimiter: Column) -> Column:
    escaped = concat(lit(r"\x{"), F.hex(F.ascii(delimiter)), lit("}"))
    return replace(lit(pattern), lit("DELIM"), escaped)
