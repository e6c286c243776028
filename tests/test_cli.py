"""Tests for the CLI and for resolving the shared folder used for intermediate results."""

from types import SimpleNamespace

import pytest

from rankcast.cli import main
from rankcast.errors import RankcastError
from rankcast.plans.catalog import JOBS
from rankcast.plans.standings import YEAR_POINT_STATS_SQL
from rankcast.sources.csv import read_written_csv
from rankcast.sources.published import read_published_table
from rankcast.storage import get_shared_folder
from tests.support import assert_matches_sql, collect_as_dict


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_publishes_result(spark, small_data, tmp_path):
    assert main(["run", "year_point_stats", small_data, "--output", str(tmp_path)]) == 0
    assert_matches_sql(
        read_published_table(spark, str(tmp_path)), YEAR_POINT_STATS_SQL, small_data
    )


def test_errors_print_message_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["run", "year_point_stats", str(tmp_path)]) == 1
    assert "entries.parquet" in capsys.readouterr().err
    assert (
        main(["run", "year_point_stats", str(tmp_path), "--folder", str(tmp_path)]) == 1
    )
    assert "takes no --folder" in capsys.readouterr().err


@pytest.mark.parametrize("target", ["--output", "--folder"])
def test_ingest_is_idempotent(spark, tmp_path, capsys, target):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "desk one.csv").write_text("year,country\n2001,Aland\n")
    for _ in range(2):
        assert (
            main(["ingest", str(tmp_path / "inbox"), target, str(tmp_path / "songs")])
            == 0
        )
        assert capsys.readouterr().out.count("Aland") == 1


@pytest.mark.parametrize("kind", ["champion", "ensemble"])
def test_forecast_from_csv_files(spark, csv_sources, tmp_path, kind):
    (tmp_path / "roster.csv").write_text(
        "country,roster_position,direct_qualifier_10\nÉsk,1,0\n", "utf-8"
    )
    options = {
        **csv_sources,
        "roster": tmp_path / "roster.csv",
        "output": tmp_path / "out",
    }
    model_args = ["--trees=3", "--max-depth=3", "--rounds=2"]
    assert (
        main(
            [
                "forecast",
                kind,
                *model_args,
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )
    assert "Ésk" in collect_as_dict(
        read_written_csv(spark, str(tmp_path / "out")), "country", "rank"
    )


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert "rankcast-" in get_shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RankcastError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
