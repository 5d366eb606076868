"""Tests for CSV I/O, cross-checked with Python's csv module. Malformed records are synthetic."""

import csv
import math
import random
from decimal import Decimal
from functools import partial
from hashlib import md5
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.files import csv_scan, csv_scan_inferred
from tallyhouse.sources import archive, csv_files, deliveries
from tallyhouse.sources.csv_format import SALES_FILES, CsvLayout, charset
from tallyhouse.sources.csv_records import read_records
from tests.compare import as_multiset, collect_rows
from tests.samples import (
    LISTING_HEADER,
    SALES_HEADER,
    csv_record,
    make_frame,
    listing_record,
    sales_record,
    write_csv_files,
    write_dataset,
)

QUERIES = named_queries()
ALPHABET = [
    "a",
    "é",
    "₹",
    "🎁",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    chr(0xFFFF),
    "NA",
]
TEXT_COLUMNS = StructType([StructField(name, StringType()) for name in "abc"])


def random_rows(n, alphabet=ALPHABET, seed=5):
    rng = random.Random(seed)

    def random_value():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 5))) or None

    return [(random_value(), random_value(), random_value()) for _ in range(n)]


def records_by_position(records_df):
    return sorted(
        (Path(path).name, record_no, text)
        for path, record_no, text in records_df.collect()
    )


def test_export_round_trips_through_spark_and_python_csv(spark, tmp_path):
    rows = random_rows(2000)
    export_dir = tmp_path / "export"
    csv_files.write_csv(
        make_frame(spark, rows, TEXT_COLUMNS).repartition(3), str(export_dir)
    )
    assert as_multiset(
        csv_files.read_export(spark, str(export_dir), TEXT_COLUMNS)
    ) == as_multiset(rows)

    csv_reader_rows = []
    for path in export_dir.glob("part-*"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b", "c"]
        csv_reader_rows += [[field or None for field in record] for record in records]
    assert as_multiset(csv_reader_rows) == as_multiset(rows)


def test_export_preserves_numeric_precision_and_infinities(spark, tmp_path):
    doubles = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None]
    df = make_frame(spark, [(value, -(2**63)) for value in doubles], "d double, n long")
    csv_files.write_csv(df, str(tmp_path))
    assert as_multiset(
        csv_files.read_export(spark, str(tmp_path), df.schema)
    ) == as_multiset(df)


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    csv_files.write_csv(spark.range(50), export_dir)
    csv_files.write_csv(spark.range(1), export_dir)
    assert collect_rows(csv_files.read_csv(spark, export_dir)) == [(0,)]

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_failed_export_raises(spark, tmp_path):
    csv_files.write_csv(spark.range(3), str(tmp_path))
    failing_df = spark.range(100).where("assert_true(id < 90) IS NULL")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.write_csv(failing_df, str(tmp_path))
    with pytest.raises(LookupError):
        csv_files.read_export(spark, str(tmp_path), failing_df.schema)


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    df = make_frame(spark, [("a",), (None,), (" ",)], "only string")
    csv_files.write_csv(df, str(tmp_path))
    assert as_multiset(
        csv_files.read_export(spark, str(tmp_path), df.schema)
    ) == as_multiset(df)


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    header = "Row ID,Sub-Category,Units,Sales,Open"
    records = [header, '1,"Café ""A"", B",NA,2,true', "2, x ,3,.5,False"]
    input_dir = write_csv_files(tmp_path, {"a.csv": records}, "latin1")
    df = csv_files.read_csv(spark, input_dir, encoding="latin1")
    assert df.dtypes == [
        ("row_id", "bigint"),
        ("sub_category", "string"),
        ("units", "bigint"),
        ("sales", "double"),
        ("open", "boolean"),
    ]
    expected = pd.read_csv(tmp_path / "a.csv", encoding="latin1").astype(object)
    assert as_multiset(df) == as_multiset(
        expected.where(expected.notna(), None).itertuples(index=False)
    )


def test_inferred_schema_matches_declared_schema_for_sample_listings(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    inferred_df = csv_scan_inferred(spark, data_dir)
    declared_df = csv_scan(spark, data_dir)
    assert inferred_df.dtypes == declared_df.dtypes
    assert as_multiset(inferred_df) == as_multiset(declared_df)


def test_read_fails_on_type_mismatch(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, {"a.csv": ["n", "1", "3 pcs"]})
    with pytest.raises(PySparkException, match="n is not bigint: 3 pcs"):
        csv_files.read_csv(spark, input_dir, StructType.fromDDL("n long")).collect()


def test_ingestion_preserves_field_positions_and_values(spark, tmp_path):
    rows = random_rows(2000)
    input_dir = write_csv_files(tmp_path, {"a.csv": ["a,b,c", *map(csv_record, rows)]})
    layout = CsvLayout(TEXT_COLUMNS, missing=[""])
    assert as_multiset(
        deliveries.read_accepted(spark, input_dir, layout)
    ) == as_multiset(rows)


def test_rejects_only_malformed_records_and_preserves_raw_text(spark, tmp_path):
    valid = sales_record(
        customer_name="Zoé", product_name='24", two\nlines\\', sales="1.5"
    )
    cause_by_record = {
        "": "empty",
        '7,"cut short inside quotes': "bad_shape",
        valid + ",extra": "bad_shape",
        sales_record(sales="12,50"): "bad_number",
        sales_record(quantity="3 pcs"): "bad_number",
    }
    records = [
        SALES_HEADER,
        *(text for malformed in cause_by_record for text in (malformed, valid)),
    ]
    input_dir = write_csv_files(tmp_path, {"a.csv": records}, "latin1")
    validated = (
        deliveries.read_deliveries(spark, input_dir, SALES_FILES)
        .orderBy("record_no")
        .collect()
    )

    assert [row.record_no for row in validated] == list(range(1, 11))
    assert {row.record: row.cause for row in validated[::2]} == cause_by_record
    loaded = {
        (r.outcome, r.customer_name, r.product_name, r.sales) for r in validated[1::2]
    }
    assert loaded == {("accepted", "Zoé", '24", two\nlines\\', Decimal("1.5"))}


def test_handles_crlf_bom_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbf"A",B,C\r\n1,2,"x\r\ny"\r\n3,4,5\r\n6,7,8'
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    df = deliveries.read_accepted(spark, str(tmp_path), CsvLayout(TEXT_COLUMNS))
    assert collect_rows(df) == [("1", "2", "x\r\ny"), ("3", "4", "5"), ("6", "7", "8")]


def test_read_fails_on_encoding_mismatch(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, {"a.csv": ["a,b,c", "1,2,é"]}, "latin1")
    with pytest.raises(PySparkException, match="MALFORMED_CHARACTER_CODING"):
        deliveries.read_accepted(spark, input_dir, CsvLayout(TEXT_COLUMNS)).collect()


def test_read_fails_on_reordered_columns(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, {"swapped.csv": ["a,c,b", "1,2,3"]})
    with pytest.raises(PySparkException, match="Unexpected header in .*swapped.csv"):
        deliveries.read_accepted(spark, input_dir, CsvLayout(TEXT_COLUMNS)).collect()


LONG_RECORD = '1,2,"' + "\n".join(f'{n},""b"",c' for n in range(400)) + '"'
PLAIN_RECORDS = ["2,plain,x"] * 70


@pytest.mark.parametrize(
    "records",
    [
        pytest.param(list(map(csv_record, random_rows(600))), id="random"),
        pytest.param(
            ['"\n","\n",', 'x,"\nmiddle\n",y', ',,",,\n,,"'] * 300,
            id="ambiguous quotes",
        ),
        pytest.param(
            ['1,"never closed', *PLAIN_RECORDS, '3,"a\nb",c'] * 12, id="stray quotes"
        ),
        pytest.param(
            [LONG_RECORD, "4,5,6", LONG_RECORD, LONG_RECORD], id="over many stretches"
        ),
        pytest.param(
            [
                '1,"cut',
                *PLAIN_RECORDS,
                '3,", large",c',
                '1,2,"cut',
                *PLAIN_RECORDS,
                '3,4,"\nlast"',
            ]
            * 4,
            id="cut short before a quote that could close it",
        ),
    ],
)
def test_parallel_split_of_large_file_preserves_record_boundaries(
    spark, tmp_path, settings, records
):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    files = {
        "large.csv": records,
        "also large.csv": records[1:],
        "small.csv": records[:3],
    }
    input_dir = write_csv_files(tmp_path, files)
    for max_bytes in (500, 10**6):
        records_df = read_records(
            spark,
            input_dir,
            "utf-8",
            3,
            max_whole_file_bytes=max_bytes,
            stretch_lines=17,
        )
        assert records_by_position(records_df) == sorted(
            (name.replace(" ", "%20"), record_no, text)
            for name, texts in files.items()
            for record_no, text in enumerate(texts)
        )


@pytest.mark.parametrize(("n_fields", "stretch_lines"), [(1, 1), (2, 3), (2, 60)])
def test_parallel_and_whole_file_reads_match_on_fuzzed_input(
    spark, tmp_path, settings, n_fields, stretch_lines
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    rng = random.Random(8)
    for file_no, quote_weight in enumerate([1, 2, 4, 8] * 3):
        text = "".join(
            rng.choices('a,\n\r"', weights=[6, 6, 4, 1, quote_weight], k=5000)
        )
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
    read = partial(read_records, spark, str(tmp_path), "utf-8", n_fields)
    assert as_multiset(
        read(max_whole_file_bytes=0, stretch_lines=stretch_lines)
    ) == as_multiset(read())


def archive_frame(spark, files):
    rows = [
        (name, i, text) for name, texts in files.items() for i, text in enumerate(texts)
    ]
    return make_frame(
        spark, rows[::-1], "file_name string, record_no long, record string"
    )


def test_restore_preserves_archived_bytes_and_order(spark, tmp_path):
    records = ["A,B,C", *(f'{i},é,"x\ny"' for i in range(1, 10))]
    layout = CsvLayout(TEXT_COLUMNS, "latin1")
    restore_dir = str(tmp_path / "files")
    archive.restore_files(
        archive_frame(spark, {"a.csv": records}),
        restore_dir,
        layout,
        records_per_file=2,
    )

    parts = [path.read_bytes() for path in sorted(tmp_path.rglob("part-*"))]
    assert max(part.count(b"x\ny") for part in parts) == 2
    assert all(part.startswith(b"A,B,C\n") for part in parts)
    content = b"".join(part.removeprefix(b"A,B,C\n") for part in parts)
    assert content == "".join(f"{record}\n" for record in records[1:]).encode("latin1")


def test_restore_preserves_source_file_and_record_boundaries(spark, tmp_path):
    special_char_name = "_in/é ~*%+@1-2.csv"
    files = {
        special_char_name: ["a,b,c", '1,2,"cut', "1,2,3", 'closing"', "", "4,5,6"],
        "é" * 300: ["a,b,c", "1,2,3"],
        "b.csv": ["a,b", '1,"two\nlines', "1,2,3"],
    }
    layout = CsvLayout(TEXT_COLUMNS)
    restore_dir = str(tmp_path / "files")
    archive.restore_files(archive_frame(spark, files), restore_dir, layout)
    validated_df = deliveries.read_deliveries(spark, restore_dir, layout)
    assert set(
        collect_rows(validated_df.select("file_name", "record_no", "cause"))
    ) == {
        (special_char_name, 1, "bad_shape"),
        (special_char_name, 2, None),
        (special_char_name, 3, "bad_shape"),
        (special_char_name, 4, "empty"),
        (special_char_name, 5, None),
        ("é" * 12 + "..." + md5("é".encode() * 300).hexdigest(), 1, None),
        ("b.csv", 1, "bad_shape"),
        ("b.csv", 2, None),
    }


def test_read_fails_on_reordered_header_in_archive(spark, tmp_path):
    files = {
        "swapped.csv": [
            SALES_HEADER.replace("City,State", "State,City"),
            sales_record(),
        ]
    }
    with pytest.raises(PySparkException, match="Unexpected header in swapped.csv"):
        QUERIES["csv_scan_latin1"](
            spark, write_dataset(tmp_path, sales_files=files)
        ).collect()


@pytest.mark.parametrize("is_in_last_field", [False, True])
def test_unterminated_quote_does_not_affect_other_records(
    spark, tmp_path, is_in_last_field
):
    def build_files(header, make_record, ambiguous_fields):
        prefix = make_record().rsplit(",", 1)[0] if is_in_last_field else "2"
        later_records = [
            *[make_record()] * 50,
            make_record(**ambiguous_fields),
            make_record(),
        ]
        return {
            "a.csv": [header, make_record(), f'{prefix},"cut short'],
            "b.csv": [header, *later_records],
        }

    data_dir = write_dataset(
        tmp_path,
        sales_files=build_files(
            SALES_HEADER, sales_record, {"product_name": ", large"}
        ),
        listing_files=build_files(
            LISTING_HEADER, listing_record, {"description": "\nNew line."}
        ),
    )
    for name in (
        "csv_scan",
        "csv_scan_inferred",
        "load_order_lines_job",
        "stream_csv_ingest",
    ):
        assert QUERIES[name](spark, data_dir).count() == 53
    assert (
        sum(
            row.n_loaded for row in QUERIES["csv_load_audit"](spark, data_dir).collect()
        )
        == 53
    )


def test_malformed_record_fails_read_unless_drop_malformed_is_set(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, {"a.csv": ["record,cause", "1,a", '2,"cut', *["3,b"] * 50]}
    )
    assert csv_files.read_csv(spark, input_dir, drop_malformed=True).count() == 51
    with pytest.raises(PySparkException, match="Record 2 of .*a.csv is malformed"):
        csv_files.read_csv(spark, input_dir).collect()


def test_charset_resolves_encoding_aliases():
    assert {charset(name) for name in ("latin1", "Latin-1", "ISO-8859-1")} == {
        "ISO-8859-1"
    }
    with pytest.raises(ValueError, match="Unsupported"):
        charset("utf-16")
