"""Tests for reading, restoring and exporting CSV files. All data, including malformed lines, is synthetic."""

import re
from datetime import datetime
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from tests import odd_tables
from tests.comparing import assert_rows_equal
from tests.making import (
    HEADER,
    IN_MEMORY_SETTINGS,
    LandingDirectory,
    Line,
    time_at,
    day,
    make_df,
    make_lines_df,
)
from tillstream.functions.csv_fields import split_all_fields, parse_as, split_fields
from tillstream.retail import product_sales
from tillstream.retail.batch_report import run_batch_report
from tillstream.retail.csv_export import (
    export_day_files,
    read_day_files,
    stream_day_files,
)
from tillstream.retail.csv_load import CsvLayout, start_csv_load
from tillstream.retail.live_totals import start_purchase_stream
from tillstream.retail.product_sales import read_export, start_product_sales
from tillstream.sources import csv_files, csv_headers, csv_schema
from tillstream.sources.result_tables import read_result_table
from tillstream.sources.schemas import (
    INVOICE_CSV_HEADER,
    INVOICE_LINE,
    RETAIL_CSV_LINES,
)
from tillstream.streaming.settings import StreamSettings
from tillstream.streaming.sinks import append_to_table


def reference_split_fields(line):
    fields, remaining = [], f"{line},"
    while field_match := re.match(r'"((?:[^"]|"")*)",|([^",]*),', remaining):
        fields.append(
            field_match[2]
            if field_match[1] is None
            else field_match[1].replace('""', '"')
        )
        remaining = remaining[field_match.end() :]
    return [] if remaining else fields


def test_field_splitting_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a",', repeat=length)
    ]
    split_df = make_df(spark, zip(lines), "line string").select(
        "line", split_fields(col("line"), 3).alias("fields")
    )
    expected = {
        line: fields
        for line in lines
        if len(fields := reference_split_fields(line)) == 3
    }
    assert dict(split_df.where(size("fields") == 3).collect()) == expected
    variable_length_rows = split_df.select(
        "line", split_all_fields(col("line"))
    ).collect()
    assert dict(variable_length_rows) == {
        line: reference_split_fields(line) for line in lines
    }


def test_field_splitting_preserves_long_fields_and_rejects_multiline_records(spark):
    text = 'say "hi", ' * 100_000
    lines_df = make_df(
        spark,
        [('1,"' + text.replace('"', '""') + '"',), ('1,"a\nb"',), ('"\na\nb',)],
        "line string",
    )
    assert_rows_equal(
        lines_df.select(split_fields(col("line"), 2)), [(["1", text],), ([],), ([],)]
    )
    assert lines_df.select(split_all_fields(col("line"))).first()[0] == ["1", text]


def read_lines(spark, input_dir):
    return csv_files.read_lines(spark, input_dir, INVOICE_CSV_HEADER)


def parse(spark, lines):
    raw_df = make_df(
        spark,
        [("day.csv", line) for line in lines],
        "file_name string, raw_line string",
    )
    return csv_files.parse_lines(raw_df, INVOICE_LINE)


def test_parse_lines_casts_values_without_trimming(spark):
    parsed_df = parse(
        spark, ['"2"," a ","jar, 9"" tall",-1,2024-01-05 10:00:00,.5,"7"', ',"",,,,,']
    )
    expected_row = (
        "day.csv",
        "2",
        " a ",
        'jar, 9" tall',
        -1,
        datetime(2024, 1, 5, 10),
        0.5,
        7,
    )
    assert_rows_equal(
        csv_files.valid_rows(parsed_df), [expected_row, ("day.csv", *[None] * 7)]
    )


def test_parse_lines_rejects_malformed_lines_with_reason(spark):
    parsed_df = parse(
        spark, odd_tables.VALID_CSV_LINES + odd_tables.MALFORMED_CSV_LINES
    )
    errors_by_line = dict(
        csv_files.rejected_lines(parsed_df).select("raw_line", "problem").collect()
    )
    assert errors_by_line.keys() == set(odd_tables.MALFORMED_CSV_LINES)
    assert errors_by_line[HEADER] == "unreadable quantity"
    assert (
        errors_by_line["1,A,mug,2,2024-01-05 09:30:00,1.25"]
        == "wrong field count or broken quoting"
    )
    assert csv_files.valid_rows(parsed_df).count() == len(odd_tables.VALID_CSV_LINES)


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse_as(col("text"), "boolean")


@pytest.mark.parametrize("lines_per_part", [4, 1000])
def test_restored_files_match_archived_lines(spark, output, lines_per_part):
    archived_lines = odd_tables.retail_csv_lines()
    csv_files.restore_files(
        make_df(spark, archived_lines, RETAIL_CSV_LINES),
        output,
        INVOICE_CSV_HEADER,
        lines_per_part,
    )
    expected = [
        (file_name, line)
        for file_name, line_no, line in archived_lines
        if line_no > 1 and line
    ]
    assert_rows_equal(read_lines(spark, output), expected)


def test_read_lines_skips_only_header_when_file_spans_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    landing_dir = LandingDirectory(tmp_path / "in")
    lines = [f"{i},A,mug,1,2024-01-05 09:30:00,1.5,7" for i in range(100)]
    landing_dir.put_csv("a day+50%.csv", *lines)
    raw_df = read_lines(spark, landing_dir.path)
    assert raw_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(raw_df, [("a day+50%.csv", line) for line in lines])


def test_read_lines_preserves_control_characters(spark, tmp_path):
    landing_dir = LandingDirectory(tmp_path / "in")
    lines = [
        f"{char}1,A,m{char}ug,1,,,7"
        for char in map(chr, [*range(10), *range(11, 33), 0x85, 0x2028, 0xFEFF])
    ]
    landing_dir.put_csv("day.csv", *lines)
    assert_rows_equal(
        read_lines(spark, landing_dir.path), [("day.csv", line) for line in lines]
    )


def test_inference_reports_types_per_file_and_saves_schema_for_batch_and_streaming(
    spark, tmp_path, output
):
    landing_dir = LandingDirectory(tmp_path / "in")
    landing_dir.put_csv("good.csv", "1,A,mug,2,2024-01-05 09:30:00,1.25,")
    landing_dir.put_csv("spoiler.csv", "R1,A,mug,2.5,2024-01-05 09:30:00,2,")
    types_df = csv_schema.run_inference(
        read_lines(spark, landing_dir.path), INVOICE_CSV_HEADER, output
    )
    quantity_types_df = types_df.where("column_name = 'Quantity'").drop("column_name")
    assert_rows_equal(
        quantity_types_df,
        [("good.csv", "int", 1), ("spoiler.csv", "double", 1), (None, "double", 2)],
    )

    schema = csv_schema.load_schema(spark, output)
    invoice_date = datetime(2024, 1, 5, 9, 30)
    expected = [
        ("1", "A", "mug", 2.0, invoice_date, 1.25, None),
        ("R1", "A", "mug", 2.5, invoice_date, 2.0, None),
    ]
    assert_rows_equal(csv_files.read_csv(spark, landing_dir.path, schema), expected)
    job = append_to_table(
        csv_files.stream_csv(spark, landing_dir.path, schema),
        f"{output}/streamed",
        settings=IN_MEMORY_SETTINGS,
    )
    assert_rows_equal(job.finish(), expected)


def test_load_schema_returns_latest_saved_schema(spark, output):
    with pytest.raises(FileNotFoundError):
        csv_schema.load_schema(spark, output)
    csv_schema.save_schema(spark, RETAIL_CSV_LINES, output)
    csv_schema.save_schema(spark, INVOICE_LINE, output)
    assert csv_schema.load_schema(spark, output) == INVOICE_LINE


def test_export_round_trips_and_streams_one_file_per_micro_batch(
    spark, tmp_path, output
):
    lines = [
        Line(
            1,
            day(0),
            "R1",
            " a ",
            'jar, 9" \\ é😀',
            -2,
            time_at(9, 30, 0.000001),
            2.555,
            None,
        ),
        Line(2, day(1), "2", "B", None, None, None, None, 2**40),
    ]
    export_day_files(make_lines_df(spark, lines), output)
    assert_rows_equal(
        read_day_files(spark, f"{output}/*/*.csv"), [line[2:] for line in lines]
    )

    job = append_to_table(
        stream_day_files(spark, output),
        str(tmp_path / "streamed"),
        settings=IN_MEMORY_SETTINGS,
    )
    assert_rows_equal(job.finish(), [line[2:] for line in lines])
    assert_rows_equal(job.table.read_deliveries().select("delivery"), [(0,), (1,)])


def test_read_day_files_handles_extra_and_reordered_columns(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "Country,CustomerId,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice\n"
        "Narnia,17.0,5,A,mug,6,2024-01-01 08:26:00,2.55\n"
    )
    assert_rows_equal(
        read_day_files(spark, str(tmp_path)),
        [("5", "A", "mug", 6, time_at(8, 26), 2.55, 17)],
    )


def test_export_round_trip_preserves_numeric_looking_strings(spark, output):
    lines = [
        Line(invoice_no="007", stock_code=code, description="1e3")
        for code in ("84029D", "84029F", "84029")
    ]
    export_day_files(make_lines_df(spark, lines), output)
    assert_rows_equal(read_day_files(spark, output), [line[2:] for line in lines])


_FILES_BY_LAYOUT = {
    CsvLayout(
        line_end="\r\n"
    ): f"{HEADER}\r\n007,84029D,mug,6,2024-01-01 08:26:00,2.5,17\r\n",
    CsvLayout(("Bill", *INVOICE_CSV_HEADER[1:]), by_header=True): (
        'Country,customerid,"Bill",StockCode,Description,Quantity,InvoiceDate,UnitPrice\r\n'
        '"Narnia, North",17.0,007,84029D,mug,6,2024-01-01T08:26:00.000,25e-1\r\n'
    ),
}


@pytest.mark.parametrize("layout", _FILES_BY_LAYOUT, ids=["line end", "header"])
def test_csv_jobs_support_custom_layouts(spark, tmp_path, output, layout):
    landing_dir = LandingDirectory(tmp_path / "in")
    (landing_dir.folder / "day.csv").write_bytes(_FILES_BY_LAYOUT[layout].encode())
    expected_row = ("day.csv", "007", "84029D", "mug", 6, time_at(8, 26), 2.5, 17)
    assert_rows_equal(
        start_csv_load(spark, landing_dir.path, output, layout=layout).finish(),
        [expected_row],
    )
    assert_rows_equal(
        run_batch_report(spark, landing_dir.path, output, layout=layout).tables[
            "lines_without_nulls"
        ],
        [expected_row],
    )
    assert_rows_equal(
        start_purchase_stream(spark, landing_dir.path, output, layout=layout).finish(),
        [(17, time_at(8), time_at(9), 1, 15)],
    )


def test_product_sales_uses_per_file_headers_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    landing_dir = LandingDirectory(tmp_path / "in")
    (landing_dir.folder / "1.csv").write_text(
        "StockCode,Till.No,Quantity,UnitPrice,InvoiceDate\n007,4,2,3,2024-01-01 08:00:00\n007,4,two,3,\n7,4,1\n"
    )
    assert_rows_equal(
        start_product_sales(spark, landing_dir.path, output).finish(),
        [("007", 1, 2, 6, time_at(8))],
    )
    (landing_dir.folder / "2.csv").write_bytes(
        b"invoicedate,UNITPRICE,quantity,stockcode,New\r\n,0.25,-1,007,x\r\n,,,,\r\n"
    )
    (landing_dir.folder / "3.csv").write_text("some,other,file\n")
    start_product_sales(spark, landing_dir.path, output).finish()

    assert_rows_equal(
        spark.sql("SELECT * FROM product_sales"),
        [("007", 2, 1, 5.75, time_at(8)), (None, 1, None, None, None)],
    )
    errors_df = read_result_table(spark, f"{output}/product_sales_quarantine").select(
        "problem"
    )
    assert_rows_equal(
        errors_df,
        zip(["unreadable Quantity", csv_files.MALFORMED, csv_headers.NO_HEADER]),
    )
    schema = csv_schema.load_schema(spark, output)
    assert schema["Till.No"].dataType.simpleString() == "int"
    assert_rows_equal(
        read_export(spark, landing_dir.path, schema).select("`Till.No`"),
        [(4,), (None,), (None,)],
    )


def test_product_sales_infers_only_extra_columns_and_casts_only_required_columns(
    spark, tmp_path, output
):
    landing_dir = LandingDirectory(tmp_path / "inbox")
    lines = ["Low,High,Over,Under,StockCode,Quantity,UnitPrice,InvoiceDate"]
    lines.append(
        f"{-(2**31)},{2**31 - 1},{2**31},{-(2**31) - 1},007,2,3,2024-01-01 08:00:00"
    )
    (landing_dir.folder / "day 1+%.csv").write_text("\n".join([*lines, "broken"]))
    (landing_dir.folder / "no header.csv").write_text("stray\n")
    with (
        patch.object(
            csv_schema, "infer_types", wraps=csv_schema.infer_types
        ) as infer_types_spy,
        patch.object(
            csv_files, "type_fields", wraps=csv_files.type_fields
        ) as type_fields_spy,
    ):
        assert_rows_equal(
            start_product_sales(spark, landing_dir.path, output).finish(),
            [("007", 1, 2, 6, time_at(8))],
        )
    assert (
        len(infer_types_spy.call_args.args[1])
        == len(type_fields_spy.call_args.args[1])
        == 4
    )
    column_types = [
        field.dataType.simpleString() for field in csv_schema.load_schema(spark, output)
    ]
    assert column_types == [
        "int",
        "int",
        "bigint",
        "bigint",
        "string",
        "bigint",
        "double",
        "timestamp_ntz",
    ]
    rejected_df = read_result_table(spark, f"{output}/product_sales_quarantine").select(
        "file_name", "raw_line"
    )
    assert_rows_equal(
        rejected_df, [("day 1+%.csv", "broken"), ("no header.csv", "stray")]
    )


_SALES_HEADER = "StockCode,Quantity,UnitPrice,InvoiceDate"
_SWAPPED_HEADER = "StockCode,UnitPrice,Quantity,InvoiceDate"
# Synthetic test files; some are intentionally malformed.
_EDGE_CASE_FILES = {
    "repeats.csv": f"{_SALES_HEADER}\nA,2,3,\n{_SALES_HEADER}\nA,2,3,\n\n,,,\nA,two,3,\n",
    "header last.csv": f"A,5,1,\n{_SWAPPED_HEADER}\n",
    "no header.csv": "stray\n",
    "empty.csv": "",
}


@pytest.mark.parametrize(
    ("most_files", "searches"), [(10, 1), (2, 2)], ids=["few files", "too many files"]
)
def test_product_sales_reuses_headers_from_schema_inference(
    spark, tmp_path, output, most_files, searches
):
    landing_dir = LandingDirectory(tmp_path / "in")
    for file_name, content in _EDGE_CASE_FILES.items():
        (landing_dir.folder / file_name).write_text(content)
    with (
        patch.object(csv_headers, "headers", wraps=csv_headers.headers) as headers_spy,
        patch.dict(vars(product_sales), _MAX_REUSED_HEADERS=most_files),
    ):
        sales_df = start_product_sales(
            spark, landing_dir.path, output, StreamSettings(files_per_delivery=None)
        ).finish()
    assert_rows_equal(sales_df, [("A", 3, 5, 17, None), (None, 1, None, None, None)])
    rejected_df = read_result_table(spark, f"{output}/product_sales_quarantine").select(
        "file_name", "problem"
    )
    assert_rows_equal(
        rejected_df,
        [
            ("repeats.csv", "unreadable Quantity"),
            ("no header.csv", csv_headers.NO_HEADER),
        ],
    )
    assert headers_spy.call_count == searches


@pytest.mark.parametrize("name", ["1.csv", "2.csv"], ids=["replaced", "added"])
def test_file_written_after_schema_inference_is_parsed_with_its_own_header(
    spark, tmp_path, output, name
):
    def save_schema_then_write_file(*args):
        original_save_schema(*args)
        (landing_dir.folder / name).write_text(f"{_SWAPPED_HEADER}\nB,5,1,\n")

    landing_dir = LandingDirectory(tmp_path / "in")
    original_save_schema = csv_schema.save_schema
    (landing_dir.folder / "0.csv").write_text(f"{_SALES_HEADER}\nA,2,3,\n")
    (landing_dir.folder / "1.csv").write_text(f"{_SALES_HEADER}\n")
    with patch.object(csv_schema, "save_schema", save_schema_then_write_file):
        sales_df = start_product_sales(
            spark, landing_dir.path, output, StreamSettings(files_per_delivery=None)
        ).finish()
    assert_rows_equal(sales_df, [("A", 1, 2, 6, None), ("B", 1, 1, 5, None)])
    assert_rows_equal(
        read_result_table(spark, f"{output}/product_sales_quarantine"), []
    )
