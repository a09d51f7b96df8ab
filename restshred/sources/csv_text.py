"""CSV text to cells, parsed on the JVM.

A record ends at a line break outside quotes; fields are separated by commas; a
field starting with a double quote runs to the matching quote, ``""`` inside it
standing for one quote, and may hold commas and line breaks. In any other field a
quote is an ordinary character. The first record is the header. An unquoted empty field is NULL, a quoted empty field is ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One field and the separator after it: a quoted field with whatever follows its closing quote, or a bare run of
# characters, then a comma, a line break or the end of the text. Possessive repeats need no stack, however long a field is.
_QUOTED = r'"((?:[^"]++|"")*+)"?+([^,\r\n]*+)'
_FIELD = rf'(?:{_QUOTED}|[^,\r\n]*+)(?:,|\r\n|\n|\r|\z)'


def csv_values(files: DataFrame, key_cols: list[str], content_col: str = "content") -> DataFrame:
    """Every field of CSV text: ``key_cols`` + ``rec`` (0 = header), ``col_no``, ``value``.

    Tokens are found with one regular expression; record numbers are running counts
    of line-break separators within a file, so each file is ranked on its own.
    """
    tokens = files.select(
        *key_cols,
        F.posexplode(F.regexp_extract_all(F.col(content_col), F.lit(_FIELD), 0)).alias("i", "tok"),
        F.length(F.col(content_col)).alias("_len"),
    )
    sep = F.regexp_extract("tok", r'(,|\r\n|\n|\r)\z', 1)
    raw = F.substring("tok", F.lit(1), F.length("tok") - F.length(sep))
    cells = tokens.select(*key_cols, "i", raw.alias("raw"), sep.alias("sep"), "_len")
    w = Window.partitionBy(*key_cols).orderBy("i")
    ended = F.when(F.col("sep").isin("\n", "\r\n", "\r"), 1).otherwise(0)
    numbered = cells.withColumn("rec", F.coalesce(F.sum(ended).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = numbered.withColumn("_prev_sep", F.lag("sep").over(w))
    # A regex scan ends with an empty match at the end of the text; it is a field only
    # when the previous separator was a comma (a trailing empty field).
    numbered = numbered.filter(~((F.col("raw") == "") & (F.col("sep") == "") & (F.coalesce(F.col("_prev_sep"), F.lit("\n")) != ",")))
    numbered = numbered.withColumn("col_no", F.row_number().over(Window.partitionBy(*key_cols, "rec").orderBy("i")) - 1)
    quoted = F.col("raw").startswith('"')
    value = (
        F.when(quoted, F.concat(F.replace(F.regexp_extract("raw", _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract("raw", _QUOTED, 2)))
        .when(F.col("raw") == "", F.lit(None).cast("string"))
        .otherwise(F.col("raw"))
    )
    return numbered.select(*key_cols, "rec", "col_no", value.alias("value"))


def csv_cells(files: DataFrame, key_cols: list[str], content_col: str = "content") -> DataFrame:
    """Data cells: ``key_cols`` + ``row_no`` (from 1), ``col_no``, ``column_name``, ``value``."""
    vals = csv_values(files, key_cols, content_col)
    header = vals.filter(F.col("rec") == 0).select(*key_cols, "col_no", F.col("value").alias("column_name"))
    body = vals.filter(F.col("rec") > 0)
    return body.join(header, [*key_cols, "col_no"], "left").select(
        *key_cols, F.col("rec").cast("long").alias("row_no"), "col_no", "column_name", "value"
    )

