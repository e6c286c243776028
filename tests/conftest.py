"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from rankcast.operators import joins
from rankcast.session import build_session
from tests.made_up_tables import write_tables
from tests.support import table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "10g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, as they would on large data."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def songs(spark):
    """Return eight synthetic songs whose statistics can be calculated by hand."""
    return table(
        spark,
        "entry_id long, year long, country string, final_place long, final_total_points string, bpm string,"
        "language string, gender string, semi_draw_position string, age long",
        [
            (1, 2019, "Sweden", 1, "300", "120", "English", "Female", "8", 25),
            (2, 2019, "Italy", 2, "200", "100", "Italian", "Male", "-", 35),
            (3, 2019, "Malta", 11, "100", "-", "Maltese, english", "Group", "15", None),
            (4, 2021, "Sweden", 4, "100", "130", "English", "Male", "9", 26),
            (5, 2021, "Italy", 2, "400", "90", "Italian", "Mixed", "14", 34),
            (6, 2021, "Norway", 1, "400", "160", None, None, "1", 19),
            (7, 2021, "Malta", None, None, "110", "English", "Female", "16", 40),
            (8, 2020, "Atlantis", None, "-", None, "French", "Male", "10", 30),
        ],
    )


@pytest.fixture
def no_broadcast(monkeypatch, settings, many_tasks):
    """Disable broadcast joins and lower the skew threshold so frequent keys are treated as hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SMALL_PART_ROWS", 10)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), 600)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="session")
def csv_sources(tmp_path_factory):
    """Write three synthetic Latin-1 CSV files and return their paths. Eliminated songs have '-' as their results."""
    countries = ["Ésk", *(f"Land {number}" for number in range(1, 16))]
    years = range(2016, 2022)
    song_lines = ["year,country,artist_name,BPM,final_place,final_total_points"]
    for year in years:
        for position, country in enumerate(countries):
            place = (position + 5 * (year - years[0])) % len(countries) + 1
            results = f"{place},{400 - 25 * place}" if place <= 13 else "-,-"
            song_lines.append(
                f'{year},{country},"Zoë, {position}",{90 + 3 * place},{results}'
            )
    lines_by_source = {
        "entries": song_lines,
        "contests": [
            "year,host,date",
            *(f"{year},{countries[year % 3]},01/05/{year}" for year in years),
        ],
        "countries": [
            "country,region",
            *(f"{country},Région {len(country)}" for country in countries[:12]),
        ],
    }
    folder = tmp_path_factory.mktemp("csv")
    for name in lines_by_source:
        (folder / f"{name}.csv").write_text("\n".join(lines_by_source[name]), "latin-1")
    return {name: str(folder / f"{name}.csv") for name in lines_by_source}
