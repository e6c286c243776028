"""Tests for reading and writing CSV files and overwriting published results."""

import csv
import random
import re
from pathlib import Path

import pytest

from rankcast.errors import InputError
from rankcast.sources.csv import (
    read_csv,
    read_csv_any_encoding,
    read_written_csv,
    write_csv,
)
from rankcast.sources.published import (
    get_current_snapshot,
    publish,
    publish_table,
    read_published_table,
)
from rankcast.sources.tables import read_optional, read_table
from tests.support import collect_sorted_rows, table


def write(folder: Path, name: str, text: str, encoding: str = "utf-8") -> str:
    (folder / name).write_bytes(text.encode(encoding))
    return str(folder / name)


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    text = "whole,gappy,real,marked,none,huge,a.b\n1,NA,1.5,1,,1,x\n 2 ,3,1e3,-,null,99999999999999999999,None\n"
    songs = read_csv(spark, write(tmp_path, "songs.csv", text))
    assert [
        dtype for _, dtype in songs.dtypes
    ] == "bigint bigint double string double double string".split()
    assert collect_sorted_rows(songs) == [
        (1, None, 1.5, "1", None, 1, "x"),
        (2, 3, 1000, "-", None, 1e20, None),
    ]


def test_explicit_types_override_inference(spark, tmp_path):
    path = write(tmp_path, "songs.csv", "code,points\n007,-\n8,4\n")
    assert collect_sorted_rows(
        read_csv(spark, path, types={"code": "string", "points": "int"})
    ) == [("007", None), ("8", 4)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1", "utf-16"])
@pytest.mark.parametrize("title", ['Å, "b" \\', "two\nlinés"])
def test_encoding_is_detected(spark, tmp_path, encoding, title):
    text = 'year,title\n1,"' + title.replace('"', '""') + '"\n\n2\n'
    songs = read_csv_any_encoding(
        spark, write(tmp_path, "songs [1] 5%.csv", text, encoding)
    )
    assert songs.columns == ["year", "title"]
    assert collect_sorted_rows(songs) == [(1, title), (2, None)]


@pytest.mark.parametrize("alias", ["latin1", "latin-1", "ISO-8859-1"])
def test_accepts_latin_1_aliases(spark, tmp_path, alias):
    path = write(tmp_path, "a.csv", "país\nEspañol\n", "latin-1")
    assert collect_sorted_rows(read_csv(spark, path, alias), "país") == [("Español",)]


def test_reads_folder_with_mixed_encodings_and_headers(spark, tmp_path):
    write(tmp_path, "a.csv", "year,country\n1,Ésk\n", "latin-1")
    write(tmp_path, "b.csv", "country,year,place\nØst,2,7\n")
    write(tmp_path, "c.csv", "place,year,country\n8,3,Åland\n")
    songs = read_csv_any_encoding(spark, str(tmp_path), row_key="row")
    assert collect_sorted_rows(songs) == [
        (1, 1, "Ésk", None),
        (2, 2, "Øst", 7),
        (3, 3, "Åland", 8),
    ]


def test_row_key_preserves_file_order_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    path = write(
        tmp_path,
        "songs.csv",
        "line\n" + "".join(f'"{line}"\n' for line in range(1, 5001)),
    )
    assert (
        read_csv(spark, path).selectExpr("spark_partition_id()").distinct().count() > 5
    )
    assert collect_sorted_rows(read_csv(spark, path, row_key="row")) == [
        (line, line) for line in range(1, 5001)
    ]


def test_duplicate_column_names_are_suffixed_after_first_occurrence(spark, tmp_path):
    songs = read_csv(spark, write(tmp_path, "songs.csv", 'year,,"a,b",Year\n1,2,3,4\n'))
    assert songs.first().asDict() == {"year": 1, "_2": 2, "a,b": 3, "Year_4": 4}


def test_reads_header_only_file(spark, tmp_path):
    songs = read_csv(
        spark, write(tmp_path, "songs.csv", "year,country\n"), row_key="row"
    )
    assert (songs.columns, songs.count()) == (["row", "year", "country"], 0)


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("", "no header"),
        ("a,b\n1,2,3\n", "more fields"),
        ("a,b\n1,2,,4\n", "more fields"),
        ('a,b\n"x\ny",2,3,4\n', "more fields"),
        ('a,b\n1,"open\n3,4\n', "unclosed quote"),
        ('a,b\n"open,2\n3,4\n', "unclosed quote"),
    ],
)
def test_malformed_file_raises_error_with_filename(spark, tmp_path, text, reason):
    with pytest.raises(InputError, match=f"bad.csv.*{reason}"):
        read_csv(spark, write(tmp_path, "bad.csv", text))


def test_rejects_invalid_utf_8(spark, tmp_path):
    with pytest.raises(InputError, match="UTF-8"):
        read_csv(spark, write(tmp_path, "songs.csv", "country\nÉsk\n", "latin-1"))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
@pytest.mark.parametrize("header", ["{}\n", "{}\r\n", "\r\n{}\r\n"])
def test_reads_mixed_line_endings_with_multiline_fields(
    spark, tmp_path, encoding, header
):
    records = '"x\ny",1,Aland\r\n"x\r\ny",2,Bland\n\r\n\nz,7\r\n"end\r",4,""\r\nz,5,"end\r"\nz,6,"Cland"'
    text = header.format("title,points,country") + records
    songs = read_csv_any_encoding(spark, write(tmp_path, "songs.csv", text, encoding))
    assert songs.dtypes == [
        ("title", "string"),
        ("points", "bigint"),
        ("country", "string"),
    ]
    assert collect_sorted_rows(songs, "points", "title", "country") == [
        (1, "x\ny", "Aland"),
        (2, "x\r\ny", "Bland"),
        (4, "end\r", None),
        (5, "z", "end\r"),
        (6, "z", "Cland"),
        (7, "z", None),
    ]


def test_reads_large_multiline_crlf_file_without_data_loss(spark, tmp_path):
    rows = [
        (key, 'la "la",\r\n' * (key % 40 or 300_000 * (key == 400) + 1))
        for key in range(20_000)
    ]
    with (tmp_path / "songs.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("key", "title"), *rows])
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "songs.csv"))) == rows


def test_rejects_malformed_utf_16_but_accepts_replacement_character(spark, tmp_path):
    assert collect_sorted_rows(
        read_csv_any_encoding(
            spark, write(tmp_path, "good.csv", "a\n\ufffd\n", "utf-16")
        )
    ) == [("\ufffd",)]
    # Synthetic input containing an unpaired surrogate.
    (tmp_path / "bad.csv").write_bytes(
        "a\nx\ud83cy\n".encode("utf-16", "surrogatepass")
    )
    with pytest.raises(InputError, match="bad.csv.*UTF-16"):
        read_csv_any_encoding(spark, str(tmp_path / "bad.csv"))


def test_reads_windows_1252_and_rejects_unsupported_encoding(spark, tmp_path):
    path = write(tmp_path, "songs.csv", "fee in €\n“Ésk” – it’s…\n", "cp1252")
    assert read_csv(spark, path, "cp1252").first().asDict() == {
        "fee in €": "“Ésk” – it’s…"
    }
    with pytest.raises(InputError, match="koi8-r is not one of"):
        read_csv(spark, path, "koi8-r")


def test_read_optional_returns_empty_for_corrupt_part_file_but_propagates_other_errors(
    spark, tmp_path, caplog
):
    spark.range(5).write.parquet(str(tmp_path / "countries.parquet"))
    write(
        tmp_path / "countries.parquet",
        "part-99999.parquet",
        "made up for the test, and not Parquet",
    )
    assert (
        read_optional(
            spark, lambda: read_table(spark, tmp_path, "countries"), {"id": "bigint"}
        ).count()
        == 0
    )
    assert re.search("part-99999.parquet.*counts as empty", caplog.text)
    with pytest.raises(Exception, match="lost executor"):
        read_optional(
            spark,
            lambda: spark.range(1).filter("raise_error('lost executor')::boolean"),
            {"id": "bigint"},
        )


def test_read_optional_returns_empty_for_missing_or_corrupt_sources(
    spark, tmp_path, caplog
):
    write(tmp_path, "damaged.parquet", "made up for the test, and not Parquet")
    readers = (
        lambda: read_csv(spark, str(tmp_path / "absent.csv")),
        lambda: read_table(spark, tmp_path, "absent"),
        lambda: read_table(spark, tmp_path, "damaged"),
    )
    for reader in readers:
        empty_df = read_optional(spark, reader, {"year": "bigint"})
        assert (empty_df.dtypes, empty_df.count()) == ([("year", "bigint")], 0)
    assert caplog.text.count("counts as empty") == len(readers)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random text from characters that CSV writers and readers often mishandle.
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\0",
        "\t",
        "é",
        "🎵",
        "\ufeff",
        "NA",
        "\u2028",
    ]
    rng = random.Random(3)
    rows = [
        (key, *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab"))
        for key in range(5000)
    ]
    written = write_csv(
        table(spark, "key long, a string, b string", rows), str(tmp_path)
    )
    assert collect_sorted_rows(read_written_csv(spark, str(tmp_path))) == [
        (key, a or None, b or None) for key, a, b in rows
    ]

    stdlib_rows = []
    for path in Path(written.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["key", "a", "b"]
        stdlib_rows += [(int(key), a, b) for key, a, b in records]
    assert sorted(stdlib_rows) == rows


def test_rerun_overwrites_result_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = Path(write(tmp_path, "notes.txt", "keep me"))
    write_csv(table(spark, "key long", [1, 2, 3]), str(tmp_path))
    write_csv(table(spark, "name string", ["new"]), str(tmp_path))
    assert collect_sorted_rows(read_written_csv(spark, str(tmp_path))) == [("new",)]
    assert collect_sorted_rows(
        spark.read.csv(str(tmp_path / "current"), header=True)
    ) == [("new",)]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "current"))) == [("new",)]
    assert (
        spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
        ).count()
        == 1
    )
    assert unrelated_file.read_text() == "keep me"


def test_write_csv_refuses_to_replace_unmanaged_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(InputError, match="in the way"):
        write_csv(table(spark, "key long", [1]), str(tmp_path))


def test_interrupted_publish_keeps_previous_snapshot(spark, tmp_path):
    folder = str(tmp_path / "result")
    assert get_current_snapshot(spark, folder) is None
    publish_table(table(spark, "key long", [1]), folder)

    def write_then_fail(path):
        table(spark, "key long", [2]).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, folder, write_then_fail)
    assert collect_sorted_rows(read_published_table(spark, folder)) == [(1,)]
    publish_table(table(spark, "key long", [3]), folder)
    assert collect_sorted_rows(read_published_table(spark, folder)) == [(3,)]
