"""Column expressions that parse the CSV dialect of the input files.

Fields are comma-delimited. Records end with LF, CRLF or CR, which may be mixed. A field starting
with a quote extends to the closing quote or EOF. Inside it, a doubled quote is an escaped quote,
and any text after the closing quote is appended. Other quotes and backslashes are literals.

Spark's CSV reader is not a substitute: it applies one header and line separator to all input, and
cannot distinguish missing fields from empty ones, or records with too few fields from too many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'


def first_record(text: Column) -> Column:
    """Return the first record, or '' if the first line is empty."""
    return F.regexp_extract(text, rf"\A{RECORD_PATTERN}", 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether `text` ends inside a quoted field. It must start at a field boundary."""
    return text.rlike(rf'\A(?:{_CELL_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z')


def split_blocks(text: Column, records_per_block: int) -> Column:
    """Split text into blocks of `records_per_block` records. The last block may be smaller."""
    block_pattern = rf"(?:{RECORD_PATTERN}[\r\n]*+){{1,{records_per_block}}}+"
    return F.regexp_extract_all(text, F.lit(block_pattern), 0)


def split_records(text: Column) -> Column:
    """Split text into records, dropping line terminators and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
