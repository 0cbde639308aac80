"""Tests for reading and writing CSV files. The malformed lines are synthetic test data."""

import gzip
from itertools import product

import pytest

from snapledger.errors import MissingDataError
from snapledger.functions.delimited import join_fields
from snapledger.operators.dedup import dedup_by_key
from snapledger.session import override_settings
from snapledger.sources.csv_files import read_csv, write_csv
from snapledger.sources.daily_files import read_daily_file
from tests.support import row_multiset, jan, table


def test_reads_fields_as_strings_and_keeps_rows_with_wrong_field_count(spark, tmp_path):
    lines = [
        "k;v;day",
        "007; é ;x",
        '"a;b";"say ""hi""";""',
        "short",
        "long;1;2;3",
        'c\\;"d\\";e',
    ]
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    df = read_csv(spark, str(tmp_path / "day.csv.gz")).drop("line_id")
    assert df.columns == ["k", "v", "day (delivered)"]
    assert row_multiset(df) == row_multiset(
        [
            ("007", " é ", "x"),
            ("a;b", 'say "hi"', None),
            ("short", None, None),
            ("long", "1", "2"),
            ("c\\", "d\\", "e"),
        ]
    )


def test_gzip_and_plain_files_yield_same_rows_in_same_order(spark, tmp_path):
    alphabet = ["a", ";", '"', " ", "\\", "#"]
    lines = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    content = "\n".join(
        ["\ufeffk;v.1;line_id", *lines, "\t", "k;v.1;line_id", "é;1;2;3"]
    ).encode()
    (tmp_path / "day.csv").write_bytes(content)
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress(content))
    plain_df, gzip_df = (
        read_csv(spark, str(tmp_path / name)).orderBy("line_id").drop("line_id")
        for name in ("day.csv", "day.csv.gz")
    )
    assert gzip_df.columns == plain_df.columns == ["k", "v.1", "line_id (delivered)"]
    assert gzip_df.collect() == plain_df.collect()


def test_rejects_file_without_header(spark, tmp_path):
    (tmp_path / "day.csv").touch()
    with pytest.raises(MissingDataError):
        read_csv(spark, str(tmp_path / "day.csv"))


def test_dedup_keeps_first_row_per_key_across_splits_and_part_files(spark, tmp_path):
    for part, num_lines in enumerate([300, 2_000]):
        lines = (f"{i % 150};part {part} line {9_999 - i}" for i in range(num_lines))
        (tmp_path / f"part-{part}.csv").write_text("\n".join(["k;v", *lines]))
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        deduped_rows = row_multiset(dedup_by_key(read_csv(spark, str(tmp_path)), ["k"]))
    assert deduped_rows == row_multiset(
        (str(i), f"part 0 line {9_999 - i}") for i in range(150)
    )


def test_export_writes_expected_lines_and_round_trips(spark, tmp_path):
    values = [None, "", " a ", "a;b", '"', 'a"b', "a\\", '\\"']
    values += ["a\nb", "a\rb", "a\r\nb", "#a", "é"]
    df = table(
        spark, *((value, "x") for value in values), *(("x", value) for value in values)
    )
    write_csv(table(spark, ("earlier", "export")), str(tmp_path))
    write_csv(df.repartition(2), str(tmp_path))

    parts = [
        gzip.decompress(part.read_bytes()).decode()
        for part in tmp_path.glob("*.csv.gz")
    ]
    assert len(parts) == 2 and all(part.startswith("k;v\n") for part in parts)
    expected_lines = [row[0] for row in df.select(join_fields(["k", "v"])).collect()]
    assert [
        line for line in expected_lines if f"\n{line}\n" not in "".join(parts)
    ] == []
    round_trip_df = read_csv(spark, str(tmp_path), multiline=True).drop("line_id")
    assert row_multiset(round_trip_df) == row_multiset(
        (key or None, value or None) for key, value in df.collect()
    )


@pytest.mark.parametrize("form", ["csv", "multiline-csv", "strict-csv"])
def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path, form):
    files = {
        "1.csv": b"k;v\na;1\nk;v",
        "2 [moved] 100%.csv": "\ufeffv;k\n2;b".encode(),
        "3.csv.gz": gzip.compress(b"w;k;v\r\nx;c;3"),
        "4.csv": b"\nk\nd",
        "5.csv": b"",
        "6.csv": b"k;v\ne;5",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    df = (
        read_daily_file(spark, str(tmp_path), jan(1), form)
        .orderBy("line_id")
        .drop("line_id")
    )
    assert df.columns == ["k", "v", "w"]
    assert df.collect() == [
        *[("a", "1", None), ("k", "v", None), ("b", "2", None)],
        *[("c", "3", "x"), ("d", None, None), ("e", "5", None)],
    ]
