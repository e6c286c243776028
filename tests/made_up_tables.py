"""Small contest tables covering edge cases. All values, including the malformed text, are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankcast.schema import (
    INTEGER_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    OUTCOME_COLUMNS,
    ROSTER_TYPES,
    SOURCE_TYPES,
)

VALID_NUMBERS = [
    "7",
    " -5.1 ",
    "+.5",
    "1.2e+02",
    "3.",
    "0",
    "-0",
    "1",
    "1",
    "2",
    "1.7",
    "-1.7",
    "8",
    "15",
    "35",
]
INVALID_NUMBERS = [
    None,
    "-",
    "",
    " - ",
    "NaN",
    "Infinity",
    "6 dB",
    "1d",
    "0,5",
    "0x1p3",
    "1e999",
    "7\n",
    "\t7",
    "\u0663",
]

# The last two sort differently by code point than by UTF-16 code unit.
COUNTRIES = [
    "Aland",
    "aland",
    "Aland ",
    "Ésk",
    "E\u0301sk",
    "nan",
    "Unknown",
    "-",
    "",
    None,
    "\uff5a",
    "🎵",
]
TITLES = [
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "NA",
    "null",
    "#1",
    "-",
    "",
    None,
]
CATEGORY_VALUES = {
    "language": [
        "English",
        "Fenish, ENGLISH",
        "Engl\u0130sh",
        "Fenish",
        "Unknown",
        "-",
        "",
        None,
    ],
    "style": ["Pop", "Dance-POP", "Folk rock", "ROC\u212a", "Ballad", "-", "", None],
    "gender": [
        "Female",
        "male",
        "Female/Male",
        "Males",
        "éMale",
        "Male duo\n",
        "Group",
        "",
        None,
    ],
}

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def write_tables(output_dir: Path, n_rows: int, seed: int = 7) -> str:
    """Write all nine tables to ``output_dir`` as Parquet; ``n_rows`` sets the approximate size of those that scale."""
    for name, table in make_tables(n_rows, seed).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_tables(n_rows: int, seed: int = 7) -> dict[str, pa.Table]:
    """Generate all nine tables, keyed by table name."""
    rng = random.Random(seed)
    song_types = {
        name: dtype
        for name, dtype in SOURCE_TYPES["entries"].items()
        if name != "entry_id"
    }
    pre_show_types = {
        name: dtype
        for name, dtype in reversed(song_types.items())
        if name not in OUTCOME_COLUMNS
    }
    entries = [
        {"entry_id": entry_id, **_make_song(rng)}
        for entry_id in rng.sample(range(-n_rows, 9 * n_rows), n_rows)
    ]
    candidates = [
        {"candidate_id": candidate_id, **_make_song(rng, ["Newland"])}
        for candidate_id in range(n_rows // 3)
    ]
    contests = [
        {
            "year": year,
            "host": host,
            "date": f"01/05/{year}",
            "semi_countries": 31,
            "final_countries": 26,
        }
        for year, host in [
            (1999, "Ésk"),
            (2009, "Aland"),
            (2010, "Ésk"),
            (2019, "🎵"),
            (2021, "Hotland"),
        ]
    ]
    countries = [
        {"country": name, "region": f"Region {len(name)}"}
        for name in ("Aland", "Ésk", "Hotland", "Z")
    ]
    roster = [
        {
            "country": name,
            "roster_position": position,
            "direct_qualifier_10": position % 2,
            "region": "Own",
        }
        for name, position in [
            ("Hotland", 1),
            ("aland", 10),
            ("Newland", 11),
            ("Ésk", 19),
            ("-", 27),
            ("Y", 0),
        ]
    ]
    class_names = [
        {
            "run_id": run_id,
            "class_code": class_code,
            "country": f"Land {(run_id + class_code) % 4}",
        }
        for run_id in range(min(n_rows, 4))
        for class_code in range(run_id + 1)
    ]
    return {
        "entries": _make_table(entries, SOURCE_TYPES["entries"]),
        "candidates": _make_table(
            candidates, {"candidate_id": "bigint", **pre_show_types, "note": "string"}
        ),
        "contests": _make_table(contests, SOURCE_TYPES["contests"]),
        "countries": _make_table(countries, SOURCE_TYPES["countries"]),
        "roster": _make_table(roster, ROSTER_TYPES),
        "entry_files": _make_entry_files(rng, n_rows),
        "prediction_log": _make_prediction_log(rng, n_rows),
        "class_log": _make_class_log(rng, n_rows),
        "class_names": _make_table(
            class_names,
            {"run_id": "bigint", "class_code": "bigint", "country": "string"},
        ),
    }


def _make_table(records: list[dict], column_types: dict) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def _make_song(rng: random.Random, extra_countries=()) -> dict:
    """Generate a random song record.

    The data is skewed: one country and one artist each account for a third of the songs. One numeric column is
    constant and another has no valid numbers.
    """
    return {
        **{
            name: rng.choice(
                rng.choice([VALID_NUMBERS, VALID_NUMBERS, INVALID_NUMBERS])
            )
            for name in NUMERIC_TEXT_COLUMNS
        },
        **{name: rng.choice([None, 0, 1, 1, 2, 5]) for name in INTEGER_COLUMNS},
        **{name: rng.choice(values) for name, values in CATEGORY_VALUES.items()},
        "year": rng.choice([None, 2009, 2010, 2019, 2020, 2021]),
        "country": rng.choice([*COUNTRIES, *extra_countries, *["Hotland"] * 6]),
        "artist_name": rng.choice(
            ["Busy", f"Artist {rng.randrange(80)}", rng.choice(TITLES)]
        ),
        "song_name": rng.choice([*TITLES, "long " * 2000]),
        "key_change_10": rng.choice(
            ["1", "1.7", "-2.9", "1e30", "9223372036854775808", "-", None]
        ),
        "instrumentalness": rng.choice(["0.1", "0.10", None]),
        "liveness": rng.choice(INVALID_NUMBERS),
        "final_place": rng.choice([None, None, 1, 3, 4, 10, 11, 26]),
        "final_total_points": rng.choice(
            [None, None, 0, 400, rng.randrange(400), rng.randrange(400)]
        ),
    }


def _make_entry_files(rng: random.Random, n_rows: int) -> pa.Table:
    files = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "written_at": _BASE_TIMESTAMP,
            "content": _make_file_content(rng),
        }
        for file_id in range(n_rows)
    ]
    return _make_table(
        files,
        {
            "file_id": "bigint",
            "file_name": "string",
            "written_at": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        },
    )


def _make_file_content(rng: random.Random) -> bytes:
    column_names = [
        "year",
        "country",
        "song_name",
        '"bpm"',
        "Year",
        "",
        "country",
        "winner",
        "place",
        "qualified_10",
    ]
    header = rng.sample(
        [*column_names, "final_place", "final_total_points", "semi_total_points"],
        rng.randrange(1, 9),
    )
    quoted_fields = ['"null"', '""', '"a,b"', '"x\r\n""y"""', 'a"b', '"a"b"']
    edge_case_fields = [
        "",
        "NA",
        "-",
        "Ésk",
        "🎵\ufffd",
        "\\",
        "a\rb",
        "1e30",
        *quoted_fields,
    ]

    def make_record() -> str:
        n_fields = len(header) + rng.choice([0] * 60 + [-1, -1, -2, -9, 1])
        return ",".join(
            rng.choice(
                rng.choice(
                    [VALID_NUMBERS, VALID_NUMBERS, ["3", "-4 "], edge_case_fields]
                )
            )
            for _ in range(n_fields)
        )

    lines = [
        ",".join(header),
        *(make_record() for _ in range(rng.choice([0, 1, 2, 4, 11, 21]))),
    ]
    text = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
    text = rng.choice(
        [text] * 8
        + [
            "\r\n" + text,
            text.rstrip("\r\n"),
            text + '"open',
            text + '1,"a""',
            "",
            "\n",
        ]
    )
    encoding = rng.choice(
        ["utf-8", "utf-8", "utf-8-sig", "latin-1", "utf-16-le", "utf-16-be"]
    )
    content = ("\ufeff" * encoding.startswith("utf-16") + text).encode(
        encoding, errors="replace"
    )
    return content + rng.choice(
        [b""] * 20 + [b"\xff", b"\xd8\xd8", b"\xdc\xdc", b"\xed\xa0\x80", b"\xc0\xaf"]
    )


def _make_prediction_log(rng: random.Random, n_rows: int) -> pa.Table:
    probabilities = [
        0.0,
        0.001,
        0.125,
        0.5,
        0.51,
        0.9,
        1.0,
        0.0201,
        0.7,
        None,
        float("nan"),
        -0.1,
        1.5,
    ]
    records = [
        {
            "log_id": log_id,
            "run_id": rng.choice([1, rng.randrange(20), rng.randrange(200)]),
            "scored_at": _BASE_TIMESTAMP
            + timedelta(days=rng.randrange(3), microseconds=rng.choice([-1, 0, 1])),
            "country": rng.choice(COUNTRIES),
            "outcome": rng.choice([0, 0, 1, 1, 2, None]),
            "forest_probability": rng.choice(probabilities),
            "boosted_probability": rng.choice(probabilities),
        }
        for log_id in range(n_rows)
    ]
    column_types = {
        "log_id": "bigint",
        "run_id": "bigint",
        "scored_at": _TIMESTAMP_TYPE,
        "country": "string",
        "outcome": "bigint",
    }
    probability_types = dict.fromkeys(
        ["forest_probability", "boosted_probability"], pa.float64()
    )
    return _make_table(
        records + rng.sample(records, n_rows // 4),
        {**column_types, **probability_types},
    )


def _make_class_log(rng: random.Random, n_rows: int) -> pa.Table:
    def make_probabilities() -> list | None:
        valid_probabilities = [
            rng.choice([0.0, 0.1, 0.2, 0.3]) for _ in range(rng.randrange(1, 6))
        ]
        return rng.choice(
            [valid_probabilities] * 10
            + [None, [], [0.5, None], [0.2, float("nan")], [1.2], [-0.1, 0.3]]
        )

    records = [
        {
            "log_id": log_id,
            "run_id": rng.randrange(40),
            "probabilities": make_probabilities(),
        }
        for log_id in range(n_rows)
    ]
    column_types = {
        "log_id": "bigint",
        "run_id": "bigint",
        "probabilities": pa.list_(pa.float64()),
    }
    return _make_table(records + rng.sample(records, n_rows // 4), column_types)
