"""Column expressions for cleaning and normalizing text fields."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: Unicode whitespace and the separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(cell: Column) -> Column:
    """Trim leading and trailing whitespace and replace null with ''."""
    # Trimming by a character list is slow, and most values start and end with visible ASCII.
    last_byte = F.substring(cell.cast("binary"), -1, 1)
    is_trimmed = cell.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, cell).otherwise(
        F.btrim(F.coalesce(cell, F.lit("")), F.lit(WHITESPACE_CHARS))
    )


def join_reasons(*codes: Column) -> Column:
    """Join non-null reason codes into the storage format: comma-separated, without spaces."""
    return F.concat_ws(",", *codes)


def split_reasons(reasons: Column) -> Column:
    """Split a comma-separated reason list into distinct, non-empty codes."""
    return F.array_distinct(F.array_remove(F.split(reasons, ","), ""))


def normalize_spelling(text: Column) -> Column:
    """Apply NFKC normalization, lowercase the text and collapse repeated spaces.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values only.
    """

    @F.pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.astype("string[python]").str.normalize("NFKC").str.lower()

    return F.regexp_replace(normalize_udf(text), " +", " ")
