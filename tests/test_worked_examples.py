"""Test jobs on small synthetic tables against hand-computed results."""

import pytest

from rankcast.plans import logged_runs, merging
from tests.support import collect_sorted_rows, table


@pytest.fixture
def data_dir(spark, songs, tmp_path):
    roster = [("Malta", 1, 0), ("Italy", 11, 1), ('The "New", Land', 27, 0)]
    log_rows = [
        (1, "Malta", 0.25, 0.25),
        (1, "Malta", 0.25, 0.25),
        (2, "Malta", 1.0, 0.5),
        (3, "Italy", 0.5, 1.0),
    ]
    log_schema = "log_id long, country string, forest_probability double, boosted_probability double"
    tables = {
        "entries": songs,
        "contests": table(
            spark, "year long, host string", [(2021, "Italy"), (2022, "Malta")]
        ),
        "countries": table(
            spark,
            "country string, region string",
            [("Sweden", "North"), ("Italy", "South")],
        ),
        "roster": table(
            spark,
            "country string, roster_position long, direct_qualifier_10 long",
            roster,
        ),
        "prediction_log": table(
            spark,
            log_schema,
            [*log_rows, (4, "Italy", None, 0.0), (5, "Norway", 1.0, 1.0)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_unmatched_join_keys(spark, data_dir):
    assert collect_sorted_rows(merging.unmatched_join_keys(spark, data_dir)) == [
        ("country", "Atlantis", 1, 1),
        ("country", "Malta", 2, 1),
        ("country", "Norway", 1, 1),
        ("year", "2019", 3, 3),
        ("year", "2020", 1, 1),
    ]


def test_publish_leaderboard_is_idempotent_and_writes_single_csv(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        logged_runs.publish_leaderboard(spark, data_dir, str(tmp_path / "out"))
    (csv_path,) = tmp_path.glob("out/current/*.csv")
    assert csv_path.read_text().splitlines() == [
        "country,score,roster_position,rank",
        "Italy,0.75,11,1",
        "Malta,0.5,1,2",
        '"The ""New"", Land",,27,3',
    ]
