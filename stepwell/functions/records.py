"""Strict parsers for CSV records and JSON objects stored in a string column.

Spark's `from_csv` requires the schema up front, and both it and `json_object_keys` silently repair malformed
input. These jobs need to report malformed input instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, column

# RFC 4180. Possessive quantifiers keep matching linear in time and avoid stack growth, regardless of cell length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CELL = r'[^",\r\n]*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CELL})'
CSV_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
CSV_CELL = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CELL})"?+,'

# Matches a line that ends inside a quoted cell. Only a quote at the start of a cell opens one; others are literal text.
ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
LENIENT_CELL = rf'\G((?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+),'
QUOTED_CELL = rf'\A"{_QUOTED_CONTENT}"\z'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_record(record: ColumnOrName) -> Column:
    """Split a record into cells, leaving quotes escaped (see `unescape_cell`). Return null for malformed quoting."""
    record = column(record)
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(CSV_CELL), 1)
    return F.when(is_plain, F.split(record, ",")).when(record.rlike(CSV_RECORD), cells)


def ends_in_quotes(line: ColumnOrName) -> Column:
    """Check whether the first line of a record ends inside a quoted cell, making the line feed part of that cell."""
    return column(line).contains('"') & column(line).rlike(ENDS_IN_QUOTES)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is only whitespace. Blank lines sort before "!", so other lines can skip the trim."""
    return (column(line) < "!") & (F.btrim(line, F.lit(" \t\r")) == "")


def split_csv_record_lenient(record: ColumnOrName) -> Column:
    """Split a record into raw cells (see `unquote_cell`), stopping at an unclosed quote. Stray quotes are literal."""
    record = column(record)
    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(LENIENT_CELL), 1)
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ","))


def unquote_cell(cell: Column) -> Column:
    """Return the unescaped content of a properly quoted cell. Other cells are returned unchanged."""
    content = unescape_cell(F.substring(cell, F.lit(2), F.length(cell) - 2))
    return F.when(cell.startswith('"') & cell.rlike(QUOTED_CELL), content).otherwise(
        cell
    )


def unescape_cell(cell: ColumnOrName) -> Column:
    return F.replace(cell, F.lit('""'), F.lit('"'))


def json_members(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level (key, value) pairs in order, including duplicates, or null for other input.

    Non-string values are returned as JSON text. Spark stops parsing after the first complete value, so the input
    is wrapped in an array with its own digest as a sentinel second element. The sentinel is parsed in second
    position only if the object has no trailing content. Spark's parser also rejects numbers longer than 1,000
    digits and values nested about 1,000 levels deep, so an object containing either is treated as malformed.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), digest, F.lit('":0}]'))
    parsed = F.array(
        F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed, lambda items: F.map_contains_key(F.get(items, 1), digest)
    )
    return F.map_entries(F.get(F.get(validated, 0), 0))
