"""Test that persisted tables stay correct across batches, late-arriving rows, restarts and replays."""

import math
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rankcast.operators.history import compute_entity_history
from rankcast.operators.models import fit_forest
from rankcast.operators.scoring import Scorer
from rankcast.sources import files
from rankcast.sources.tables import read_table
from rankcast.streaming import history_store, ingest
from tests.support import assert_same_rows, collect_as_dict, collect_sorted_rows

NUM_CHUNKS = 3


def write_chunk_to_inbox(
    source_dir: str, table_name: str, inbox: Path, chunk_index: int
) -> None:
    """Write one chunk of a table to the inbox.

    Chunks are taken in reverse order, so duplicates, earlier years and files with older timestamps arrive late.
    """
    source_table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
    chunk_size = math.ceil(len(source_table) / NUM_CHUNKS)
    path = inbox / f"{table_name}.parquet" / f"{chunk_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        source_table.slice((NUM_CHUNKS - 1 - chunk_index) * chunk_size, chunk_size),
        path,
    )
    modified_at = datetime(2020 - chunk_index, 1, 1).timestamp()
    os.utime(path, (modified_at, modified_at))


def delete_last_checkpoint_commit(state_dir: Path) -> None:
    """Simulate a crash after a batch was written but before it was committed to the checkpoint."""
    commits_dir = state_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(
    run_stream, source_dir: str, table_name: str, inbox: Path, state_dir: Path
):
    for chunk_index in range(NUM_CHUNKS):
        write_chunk_to_inbox(source_dir, table_name, inbox, chunk_index)
        run_stream()
    delete_last_checkpoint_commit(state_dir)
    return run_stream()


def test_history_merge_is_incremental_and_idempotent(spark, songs, tmp_path):
    state_dir = str(tmp_path)
    for last_year in (2019, 2021, 2021):
        history_store.merge_new_songs(songs.filter(f"year <= {last_year}"), state_dir)
    history_df = history_store.read_history(spark, state_dir)
    assert_same_rows(
        history_df.drop("new_rows").collect(), compute_entity_history(songs).collect()
    )
    assert collect_as_dict(history_df, "country", "new_rows") == {
        "Sweden": 1,
        "Italy": 1,
        "Norway": 1,
        "Malta": 1,
        "Atlantis": 0,
    }


def test_history_merges_late_and_null_year_songs_after_partial_failure(
    spark, songs, tmp_path, monkeypatch
):
    state_dir = str(tmp_path)
    original_create_note = files.create_note

    def fail_on_second_commit(session, path, text):
        if "edition-0000000002" in path:
            raise InterruptedError
        original_create_note(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_note", fail_on_second_commit)
        history_store.merge_new_songs(songs.filter("entry_id <= 5"), state_dir)
    songs = songs.union(
        songs.filter("entry_id = 1").selectExpr("9", "NULL", *songs.columns[2:])
    )
    history_store.merge_new_songs(songs, state_dir)
    history_df = history_store.read_history(spark, state_dir)
    assert_same_rows(
        history_df.drop("new_rows").collect(), compute_entity_history(songs).collect()
    )
    assert collect_as_dict(history_df, "country", "new_rows") == {
        "Sweden": 1,
        "Italy": 1,
        "Norway": 1,
        "Malta": 1,
        "Atlantis": 0,
    }


def test_ingest_records_zero_byte_file_as_rejected_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in (("empty.csv", ""), ("songs.csv", "year\n2001\n")):
        (tmp_path / "inbox" / name).write_text(text)
        ingested = ingest.ingest_folder(
            spark, str(tmp_path / "inbox"), str(tmp_path / "state")
        ).finish()
        ((file_id, reason),) = ingest.get_rejected_files(ingested).collect()
        assert file_id.endswith("empty.csv") and reason == "no header"
    assert collect_sorted_rows(ingest.get_ingested_songs(ingested), "year") == [(2001,)]


def test_interrupted_load_is_applied_exactly_once(spark, songs, tmp_path, monkeypatch):
    state_dir = str(tmp_path)
    late_df = songs.filter("entry_id > 2")
    history_store.apply_load(songs.filter("entry_id <= 2"), state_dir, "early")

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_note", raise_interrupted)
        history_store.apply_load(late_df, state_dir, "late")
    assert [history_store.apply_load(late_df, state_dir, "late") for _ in range(2)] == [
        True,
        False,
    ]
    history_df = history_store.read_history(spark, state_dir).drop("new_rows")
    assert_same_rows(history_df.collect(), compute_entity_history(songs).collect())
