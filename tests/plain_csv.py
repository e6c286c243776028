"""Character-by-character reference parser for the input CSV files, used to verify the Spark jobs."""

import math
import re
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq

from rankcast.schema import DESCRIPTIVE_COLUMNS, SONG_COLUMNS

NULL_FIELDS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}


@dataclass
class ReferenceFile:
    problem: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str | None]] = field(default_factory=list)

    def texts(self, name: str) -> list[str | None]:
        return [
            record[self.header.index(name)] if name in self.header else None
            for record in self.records
        ]

    def numbers(self, name: str) -> list[float | None]:
        return [parse_number(text) for text in self.texts(name)]

    def first_of(self, *names: str) -> str | None:
        return next((name for name in names if name in self.header), None)

    def songs(self) -> list[tuple]:
        columns = (
            self.texts(name) if name in DESCRIPTIVE_COLUMNS else self.numbers(name)
            for name in SONG_COLUMNS
        )
        return [(row_number, *song) for row_number, song in enumerate(zip(*columns), 1)]


def parse_number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(r"[0-9+\-.eE]+", text.strip(" ")):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def decode(content: bytes) -> tuple[str, str]:
    bom_encodings = (
        [("UTF-16", "utf-16")] if content[:2] in (b"\xff\xfe", b"\xfe\xff") else []
    )
    for encoding, codec in [*bom_encodings, ("UTF-8", "utf-8-sig")]:
        try:
            return encoding, content.decode(codec)
        except UnicodeDecodeError:
            continue
    return "ISO-8859-1", content.decode("latin-1")


def read(content: bytes) -> ReferenceFile:
    text = decode(content)[1]
    rows = []
    fields = []
    value = ""
    state = "start"
    pos = 0
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = (
            lookahead
            if lookahead == ('""' if state == "quoted" else "\r\n")
            else text[pos]
        )
        pos += len(token)
        if state == "quoted":
            value, state = (
                (value, "plain") if token == '"' else (value + token[0], state)
            )
        elif token == '"' and state == "start":
            state = "quoted"
        elif token == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if fields or state != "start":
                rows.append([*fields, value])
            fields, value, state = [], "", "start"
        else:
            value, state = value + token, "plain"
    if state == "quoted":
        return ReferenceFile("unclosed quote")
    if fields or state != "start":
        rows.append([*fields, value])
    if not rows:
        return ReferenceFile("no header")
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        return ReferenceFile("record with more fields than the header")
    padded_records = (record + [""] * (len(header) - len(record)) for record in records)
    return ReferenceFile(
        None,
        header,
        [
            [None if cell in NULL_FIELDS else cell for cell in row]
            for row in padded_records
        ],
    )


def read_file_contents(data_dir: str) -> dict[int, bytes]:
    rows = pq.read_table(Path(data_dir) / "entry_files.parquet").to_pylist()
    return {row["file_id"]: row["content"] for row in rows}


def read_all(data_dir: str) -> dict[int, ReferenceFile]:
    return {
        file_id: read(content)
        for file_id, content in read_file_contents(data_dir).items()
    }
