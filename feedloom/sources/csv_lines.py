"""Line-by-line CSV parsing, so that a malformed line cannot corrupt adjacent records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    replace,
    size,
    substring,
    substring_index,
    when,
)

from feedloom.functions.text import find_all
from feedloom.operators.frames import with_column_once

SENTIMENT_COLUMNS = ("target", "id", "date", "flag", "user", "text")

# Matches a field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G(?:"(?:[^"]++|"")*+"|[^",]*+),'


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``line`` with one string column per CSV field; empty fields become null.

    Fields may be unquoted or quoted, with embedded quotes escaped by doubling. Lines that are malformed
    or have the wrong field count are dropped, whereas Spark's CSV reader would parse them permissively.
    """
    terminated_line = concat("line", lit(","))
    fields = col("_fields")
    tokenized = with_column_once(
        lines, "_fields", find_all(terminated_line, _FIELD_PATTERN)
    )
    valid_records = tokenized.where(
        (size(fields) == len(columns)) & (array_join(fields, "") == terminated_line)
    )
    column_exprs = {
        column: _unquote_field(fields[index]) for index, column in enumerate(columns)
    }
    return valid_records.withColumns(column_exprs).drop("line", "_fields")


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 3), lit('""'), lit('"'))
    value = when(field.startswith('"'), unquoted).otherwise(
        substring_index(field, ",", 1)
    )
    return when(~field.isin(",", '"",'), value)
