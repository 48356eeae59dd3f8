"""Parse XML dumps that contain one ``<row .../>`` element per line.

Line-based parsing partitions a dump of any size evenly, and a truncated line does not affect other rows.
Attributes are validated and decoded with string functions, since Spark's XML parser rejects long values.
Columns are named after the attributes, with a leading underscore.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    every,
    explode,
    forall,
    from_xml,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from feedloom.functions.arrays import let
from feedloom.functions.text import find_all, strip
from feedloom.operators.frames import collect_at_most, with_column_once

MAX_COLUMNS = 100_000

# The literal format of each data type, narrowest type first.
VALUE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d{1,15}+(?:\.\d++)?|\.\d++)(?:[eE][+-]?\d\d?)?",
    "boolean": "(?i:true|false)",
    "timestamp": r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?Z?)?",
}

# Names, characters and references as defined by the XML 1.0 specification.
_NAME_START_CHARS = (
    r"A-Za-z_:\xC0-\xD6\xD8-\xF6\xF8-˿Ͱ-ͽͿ-῿‌‍⁰-↏" r"Ⰰ-⿯、-퟿豈-﷏ﷰ-�\x{10000}-\x{EFFFF}"
)
_NAME = rf"[{_NAME_START_CHARS}][{_NAME_START_CHARS}0-9.\xB7̀-ͯ‿⁀-]*+"
_ILLEGAL_VALUE_CHARS = r"<\x00-\x08\x0B\x0C\x0E-\x1F￾￿"
_LEGAL_CODE_POINTS = (
    (0x9, 0xA),
    (0xD, 0xD),
    (0x20, 0xD7FF),
    (0xE000, 0xFFFD),
    (0x10000, 0x10FFFF),
)
_BYTE_ORDER_MARK = "0000FEFF"
_UNESCAPED_AMPERSAND_PATTERN = "&(?!(?:lt|gt|amp|quot|apos|#[0-9]++|#x[0-9A-Fa-f]++);)"
_LITERAL_REPLACEMENTS = {
    **{"\r\n": " ", "\r": " ", "\n": " ", "\t": " "},
    **{"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&#38;"},
}

_QUOTED_VALUE_PATTERN = (
    rf"""(?:"[^"{_ILLEGAL_VALUE_CHARS}]*+"|'[^'{_ILLEGAL_VALUE_CHARS}]*+')"""
)
_START_TAG_PATTERN = rf"^<row(?:[ \t\r\n]++{_NAME}[ \t\r\n]*+=[ \t\r\n]*+{_QUOTED_VALUE_PATTERN})*+[ \t\r\n]*+"
_CONTENT_PATTERN = r"(?s)^>(?:(?!</row).)*+</row\s*+>\z"
_ATTRIBUTE_PATTERN = (
    r"""\G(?:^<row)?\s++([^\s=]++)\s*+=\s*+["']((?<=")[^"]*+|[^']*+)["']"""
)
_OPTIONS = {"columnNameOfCorruptRecord": "malformed", "valueTag": "#text"}


def try_cast_value(text: Column, data_type: str) -> Column:
    """Cast an attribute value to ``data_type``, returning null if it is invalid. Timestamps are parsed as UTC."""
    if data_type == "string":
        return text
    matches_format = text.rlike(rf"^{VALUE_PATTERNS[data_type]}\z")
    if data_type == "timestamp":
        text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return when(matches_format, text.try_cast(data_type))


def column_names(attributes: Iterable[str]) -> dict[str, str]:
    """Map attributes to column names. Spark is case-insensitive, so ``id`` after ``Id`` becomes ``_id#2``."""
    names, counts = {}, Counter()
    for attribute in attributes:
        counts[attribute.lower()] += 1
        occurrence = counts[attribute.lower()]
        names[attribute] = (
            f"_{attribute}#{occurrence}" if occurrence > 1 else f"_{attribute}"
        )
    return names


def strip_collision_suffix(column: str) -> str:
    """Remove the numeric suffix that ``column_names`` may have added to a column name."""
    return column.partition("#")[0]


def parse_xml_rows(
    lines_df: DataFrame, attribute_types: Mapping[str, str]
) -> DataFrame:
    """Keep lines that are a single well-formed row element and add their attributes as typed columns."""

    def parse_attribute(name: str) -> Column:
        return let(
            _decode_attribute_value(col("written")[name]),
            lambda text: try_cast_value(text, attribute_types[name]),
        )

    columns = [
        parse_attribute(name).alias(column)
        for name, column in column_names(attribute_types).items()
    ]
    return _with_raw_attributes(lines_df).select(*lines_df.columns, *columns)


def infer_attributes(lines_df: DataFrame) -> dict[str, dict[str, str]]:
    """Infer a schema per ``file_name``, mapping every attribute to the narrowest type that fits all its values.

    All files are scanned in one pass, which shuffles a single row per task and attribute.
    """
    attributes_df = _with_raw_attributes(lines_df).select(
        "file_name", explode("written").alias("name", "value")
    )
    value = col("value")
    candidate_types = [
        when(every(when(value != "", try_cast_value(value, dtype).isNotNull())), dtype)
        for dtype in VALUE_PATTERNS
    ]
    types_df = attributes_df.groupBy("file_name", "name").agg(
        coalesce(*candidate_types, lit("string"))
    )
    rows = collect_at_most(types_df, MAX_COLUMNS)
    if rows is None:
        raise ValueError(
            f"the dump has more than {MAX_COLUMNS} attributes, too many for tables"
        )
    schemas_by_file: dict[str, dict[str, str]] = {}
    for file_name, name, dtype in sorted(rows):
        schemas_by_file.setdefault(file_name, {})[name] = dtype
    return schemas_by_file


def _with_raw_attributes(lines_df: DataFrame) -> DataFrame:
    """Keep well-formed rows and add ``written``, a map of attribute names to undecoded values."""
    line = strip(col("line"))
    start_tag = col("opening")
    remainder = substr(line, length(start_tag) + 1)
    # from_xml validates an element's content, but not trailing text.
    content = from_xml(concat(lit("<row"), remainder), "malformed string", _OPTIONS)
    is_closed = (remainder == "/>") | when(
        remainder.rlike(_CONTENT_PATTERN), content["malformed"].isNull()
    )
    code_points = transform(find_all(start_tag, "&#(\\w++);", 1), _parse_code_point)
    has_legal_references = ~start_tag.rlike(_UNESCAPED_AMPERSAND_PATTERN) & forall(
        code_points, _is_legal_code_point
    )

    def build_attribute_map(names: Column) -> Column:
        has_unique_names = size(array_distinct(names)) == size(names)
        return when(
            has_unique_names,
            map_from_arrays(names, find_all(start_tag, _ATTRIBUTE_PATTERN, 2)),
        )

    is_valid_row = (start_tag != "") & is_closed & has_legal_references
    tags_df = with_column_once(
        lines_df, "opening", regexp_extract(line, _START_TAG_PATTERN, 0)
    )
    parsed_df = with_column_once(
        tags_df,
        "written",
        when(
            is_valid_row,
            let(find_all(start_tag, _ATTRIBUTE_PATTERN, 1), build_attribute_map),
        ),
    )
    return parsed_df.dropna(subset="written")


def _parse_code_point(number: Column) -> Column:
    """Parse a decimal (``65``) or hexadecimal (``x41``) character reference, returning null on overflow."""
    hex_value = conv(regexp_extract(number, "^x0*([0-9A-Fa-f]{1,6})$", 1), 16, 10)
    return when(number.startswith("x"), hex_value).otherwise(number).try_cast("int")


def _is_legal_code_point(code_point: Column) -> Column:
    return reduce(
        lambda left, right: left | right,
        [code_point.between(*bounds) for bounds in _LEGAL_CODE_POINTS],
    )


def _decode_attribute_value(raw_value: Column) -> Column:
    """Normalize whitespace in a validated attribute value and decode each reference exactly once."""

    def decode_leading_reference(segment: Column, index: Column) -> Column:
        number = substring_index(segment, ";", 1)
        utf32_hex = concat(
            lit(_BYTE_ORDER_MARK), lpad(F.hex(_parse_code_point(number)), 8, "0")
        )
        character = decode(unhex(utf32_hex), "UTF-32")
        return when(index == 0, segment).otherwise(
            concat(character, substr(segment, length(number) + 2))
        )

    normalized = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        _LITERAL_REPLACEMENTS.items(),
        raw_value,
    )
    return array_join(transform(split(normalized, "&#"), decode_leading_reference), "")
