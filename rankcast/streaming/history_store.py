"""Maintain a persisted country history with incremental loads, without rereading previously merged songs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit

from rankcast.errors import InputError
from rankcast.functions.text import MISSING_MARKERS
from rankcast.operators import history
from rankcast.schema import ENTRY_KEY
from rankcast.sources.published import (
    Snapshot,
    Metadata,
    get_current_snapshot,
    publish_table,
    read_published_table,
)

# Tracks the applied loads, the latest year, and two ID high-water marks: one for that year, one for all other songs.
_INITIAL_PROGRESS = {
    "loads": [],
    "year": None,
    "latest_through": None,
    "earlier_through": None,
}


def apply_load(songs: DataFrame, folder: str, load_name: str) -> bool:
    """Merge ``songs`` into the history in ``folder`` as its new rows, unless ``load_name`` was already applied.

    The merged table and its list of applied loads are committed atomically, so an interruption never
    leaves a load partially applied. Returns whether the history changed.
    """
    snapshot = get_current_snapshot(songs.sparkSession, folder)
    applied_loads = _get_progress(snapshot)["loads"]
    if load_name not in applied_loads:
        _merge_and_publish(
            snapshot, songs, folder, {"loads": [*applied_loads, load_name]}, "load"
        )
    return load_name not in applied_loads


def merge_new_songs(songs: DataFrame, folder: str) -> None:
    """Merge songs of any year that have arrived since the last call, assuming IDs increase in arrival order.

    Undated songs and those from earlier years are merged first, followed by the latest year's, which count as
    the new rows. Each step commits its high-water mark, so an interruption neither loses nor duplicates songs.
    """
    snapshot = _merge_latest_year(
        get_current_snapshot(songs.sparkSession, folder), songs, folder
    )
    progress = _get_progress(snapshot)
    new_songs = _filter_new_songs(
        _filter_valid_country(songs), progress["earlier_through"]
    )
    max_id, latest_year = new_songs.agg(
        F.max(ENTRY_KEY), greatest(F.max("year"), lit(progress["year"]))
    ).first()
    if snapshot and max_id is None:
        return
    backfill_df = new_songs.filter(
        (col(ENTRY_KEY) <= lit(max_id))
        & (isnull("year") | (col("year") < lit(latest_year)))
    )
    new_rows_sql = "stored" if latest_year == progress["year"] else "0L"
    snapshot = _merge_and_publish(
        snapshot,
        backfill_df,
        folder,
        {"year": latest_year, "earlier_through": max_id},
        new_rows_sql,
    )
    _merge_latest_year(snapshot, songs, folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read each country's history; ``new_rows`` counts its songs from the latest year or latest named load."""
    summaries = read_published_table(spark, folder)
    return history.finalize_history(summaries).select(
        "country", *history.HISTORY_COLUMNS, "new_rows"
    )


def _get_progress(snapshot: Snapshot | None) -> Metadata:
    if snapshot and snapshot.facts.keys() != _INITIAL_PROGRESS.keys():
        raise InputError(
            f"the history in {snapshot.path} does not say which songs it holds; start a new folder"
        )
    return snapshot.facts if snapshot else _INITIAL_PROGRESS


def _merge_latest_year(
    snapshot: Snapshot | None, songs: DataFrame, folder: str
) -> Snapshot | None:
    """Merge the latest year's songs up to the high-water mark of the earlier years."""
    progress = _get_progress(snapshot)
    max_id = progress["earlier_through"]
    if progress["latest_through"] == max_id:
        return snapshot
    is_in_range = (col(ENTRY_KEY) <= max_id) & (col("year") == lit(progress["year"]))
    pending_songs = _filter_new_songs(songs, progress["latest_through"]).filter(
        is_in_range
    )
    return _merge_and_publish(
        snapshot, pending_songs, folder, {"latest_through": max_id}, "stored + load"
    )


def _merge_and_publish(
    snapshot: Snapshot | None,
    songs: DataFrame,
    folder: str,
    progress_update: Metadata,
    new_rows_sql: str,
) -> Snapshot:
    """Merge ``songs`` and publish the history. ``new_rows_sql`` may use the ``stored`` and ``load`` new-row counts."""
    load_df = history.compute_history_summaries(_filter_valid_country(songs))
    stored_df = (
        songs.sparkSession.read.parquet(snapshot.path)
        if snapshot
        else load_df.limit(0).withColumn("new_rows", lit(0))
    )
    merged_df = history.merge_summaries(stored_df, load_df).withColumnRenamed(
        "new_rows", "load"
    )
    merged_df = merged_df.join(
        stored_df.selectExpr("country", "new_rows AS stored"), "country", "left"
    ).fillna(0, "stored")
    merged_df = merged_df.withColumn(
        "new_rows", expr(new_rows_sql).cast("bigint")
    ).drop("stored", "load")
    return publish_table(
        merged_df, folder, {**_get_progress(snapshot), **progress_update}
    )


def _filter_new_songs(songs: DataFrame, after_id: int | None) -> DataFrame:
    return songs if after_id is None else songs.filter(col(ENTRY_KEY) > after_id)


def _filter_valid_country(songs: DataFrame) -> DataFrame:
    return songs.filter(~col("country").isin(*MISSING_MARKERS))
