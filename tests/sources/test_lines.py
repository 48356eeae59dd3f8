"""Tests for line-by-line parsing of CSV, XML and plain text. The malformed lines are synthetic."""

from datetime import datetime

from feedloom.jobs.qa_dump import profile_column_completeness, convert_dump
from feedloom.operators.lines import count_lines
from feedloom.sources.csv_lines import parse_csv_lines
from feedloom.sources.files import read_lines
from feedloom.sources.xml_rows import infer_attributes, parse_xml_rows
from tests.brute_force import parse_xml_record
from tests.helpers import assert_rows, collect_by_key, create_df, settings

XML_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" Body=" &lt;p&gt;a &amp;amp; b&#xA; " />\r',
    '<row Id="2" Body="cut',
    "<row Id='3' Body=''></row>",
    '<row Id="4" />',
    '<row Id="5" Id="6" />',
    '<row Id="7" Body="a & b" />',
    '<row Id="8" Body="a < b" />',
    '<row Id="9" Body="a > b &#128512;" />',
    '<row Id="10" /><row Id="11" />',
    '<row Id="12" Body="&nbsp;" />',
    '<rows Id="13" />',
    "<row/>",
    '<row Id="14" Body="&amp;#65; &#38;lt; &#x0041;&#00066;\t\r\n&#9;&apos;&quot;;" />',
    "<row Id = '15' Body='say \"hi\"' é.x-1=\"'\">text<inner/></row >",
    *[
        f'<row Id="16" Body="{value}" />'
        for value in ("&#0;", "&#xD800;", "&#X41;", f"&#x{'F' * 20};", "&#;", "\x01")
    ],
    '<row Id="17"Body="" />',
    '<row Id="18" 1st="" />',
    '<row Id="19"><inner></row>',
    "",
]


def lines(spark, values):
    return create_df(spark, "line_id bigint, line string", enumerate(values))


def test_csv_parser_drops_only_malformed_lines(spark):
    valid_lines = ['"a ""b"", c", d ,"e\\"', ',"",x', '\\,#,"é\x00\r"']
    malformed_lines = [
        '"open,b,c',
        "a,b",
        "a,b,c,d",
        'a"b,c,d',
        '"a" ,b,c',
        'a,b,c,"open',
        "",
    ]
    parsed_df = parse_csv_lines(
        lines(spark, valid_lines + malformed_lines), ["first", "second", "third"]
    )
    assert_rows(
        parsed_df,
        [
            (0, 'a "b", c', " d ", "e\\"),
            (1, None, None, "x"),
            (2, "\\", "#", "é\x00\r"),
        ],
    )


def test_xml_rows_match_reference_parser(spark):
    records = {
        line_id: parse_xml_record(line) for line_id, line in enumerate(XML_LINES)
    }
    expected = {
        line_id: (row.get("Id"), row.get("Body"))
        for line_id, row in records.items()
        if row is not None
    }
    parsed_df = parse_xml_rows(
        lines(spark, XML_LINES), {"Id": "string", "Body": "string"}
    )
    assert collect_by_key(parsed_df, "line_id", "_Id", "_Body") == expected


def test_long_xml_record_is_not_truncated(spark):
    body = "<p>é &amp;\n" * 200_000
    line = f'<row Id="1" Body="{body.replace("&", "&amp;").replace("<", "&lt;").replace("\n", "&#xA;")}" />'
    assert (
        parse_xml_rows(lines(spark, [line]), {"Body": "string"}).first()["_Body"]
        == body
    )


def test_xml_attribute_names_are_case_sensitive(spark, workspace):
    records = [
        '<row Name="a" />',
        '<row Name="b" name="1" />',
        '<row name="2" NAME="" />',
    ]
    tables = convert_dump(
        create_df(
            spark,
            "file_name string, line string",
            [("T.xml", record) for record in records],
        ),
        workspace,
    )
    assert_rows(
        profile_column_completeness(workspace, tables),
        [("t", "_NAME", 3, 0), ("t", "_Name", 3, 2), ("t", "_name", 3, 2)],
    )
    assert_rows(
        workspace.table("t"), [(None, "a", None), (None, "b", 1), ("", None, 2)]
    )


def test_values_that_fail_to_cast_become_null(spark):
    values = [
        ("-7", "2022-06-01T08:13:45.435"),
        ("1.5", "2022-13-01T00:00:00"),
        ("9" * 20, ""),
        ("", "soon"),
    ]
    lines_df = lines(
        spark,
        [f'<row N="{number}" At="{timestamp}" />' for number, timestamp in values],
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        parsed_df = parse_xml_rows(lines_df, {"N": "bigint", "At": "timestamp"}).select(
            "_N", "_At"
        )
        assert_rows(
            parsed_df,
            [(-7, datetime(2022, 6, 1, 8, 13, 45, 435_000)), *[(None, None)] * 3],
        )


def test_schema_is_inferred_from_all_records_in_file(spark):
    dump_lines = [
        *[
            ("A.xml", f'<row Id="{row_id}" Score="1" Name="1" />')
            for row_id in range(200)
        ],
        (
            "A.xml",
            '<row Id="" Score="1.5" Name=\'x Fake="1"\' Rare="True" At="2022-06-01T08:13:45" Blank="" />',
        ),
        ("A.xml", '<row Id="cut" Lost="1"'),
        ("B.xml", "<tags>"),
    ]
    expected_types = {
        "Id": "bigint",
        "Score": "double",
        "Name": "string",
        "Rare": "boolean",
        "At": "timestamp",
    }
    inferred_schemas = infer_attributes(
        create_df(spark, "file_name string, line string", dump_lines)
    )
    assert inferred_schemas == {"A.xml": expected_types | {"Blank": "string"}}


def test_read_lines_splits_on_cr_lf_and_crlf(spark, tmp_path):
    (tmp_path / "notes.txt").write_bytes(b"band and\rAnd\r\n \n\nsand")
    assert_rows(count_lines(read_lines(spark, str(tmp_path)), "and"), [(4, 2)])
