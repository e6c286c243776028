"""Publish results as snapshots that a rerun replaces in full.

A result folder holds versioned snapshots. A snapshot is committed once its manifest exists, and the highest
committed version is current. Readers therefore never see partial output, an interrupted run leaves the previous
snapshot current, and no data is renamed, which matters on object stores. Nothing is deleted here:
old snapshots are left to the storage retention policy. Each folder supports only one writer at a time.

Results for external tools that need a stable location are published at a fixed path instead.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankcast.errors import InputError
from rankcast.sources import files

Metadata = Mapping[str, Any]

MANIFEST = "_manifest.json"
CURRENT_FOLDER_NAME = "current"

_SNAPSHOT_NAME_PATTERN = re.compile(r"edition-(\d{10})-[0-9a-f]+")


@dataclass(frozen=True)
class Snapshot:
    """A committed result: the ``path`` to its files and the metadata (``facts``) recorded by its writer."""

    path: str
    facts: Metadata


def publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], Metadata | None],
    metadata: Metadata | None = None,
) -> Snapshot:
    """Call ``write`` with a new path inside ``folder``, then commit that path as the current snapshot.

    The manifest records ``metadata`` merged with any metadata returned by ``write``.
    """
    existing_names = _list_snapshot_names(spark, folder)
    version = (
        int(_SNAPSHOT_NAME_PATTERN.fullmatch(existing_names[0])[1]) + 1
        if existing_names
        else 1
    )
    path = f"{folder}/edition-{version:010d}-{uuid.uuid4().hex[:8]}"
    snapshot = Snapshot(path, {**(metadata or {}), **(write(path) or {})})
    files.create_note(spark, f"{path}/{MANIFEST}", json.dumps(snapshot.facts))
    return snapshot


def get_current_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest committed snapshot in ``folder``, or ``None`` if there is none."""
    for name in _list_snapshot_names(spark, folder):
        manifest_path = f"{folder}/{name}/{MANIFEST}"
        if files.is_file(spark, manifest_path):
            return Snapshot(
                f"{folder}/{name}", json.loads(files.read_text(spark, manifest_path))
            )
    return None


def require_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Return the current snapshot in ``folder``, raising ``InputError`` if nothing has been published."""
    snapshot = get_current_snapshot(spark, folder)
    if snapshot is None:
        raise InputError(f"nothing has been published in {folder}")
    return snapshot


def publish_metadata(spark: SparkSession, folder: str, metadata: Metadata) -> Snapshot:
    """Publish a metadata-only snapshot, replacing the current result in ``folder``."""
    return publish(spark, folder, lambda path: metadata)


def publish_table(
    df: DataFrame, folder: str, metadata: Metadata | None = None
) -> Snapshot:
    """Publish ``df`` as a Parquet snapshot, replacing the current table in ``folder``."""
    return publish(df.sparkSession, folder, df.write.parquet, metadata)


def read_published_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current Parquet snapshot in ``folder``."""
    return spark.read.parquet(require_snapshot(spark, folder).path)


def publish_at_fixed_path(
    spark: SparkSession, folder: str, write: Callable[[str], None], metadata: Metadata
) -> Snapshot:
    """Call ``write`` with a staging path, then move the output to ``<folder>/current``.

    The previous result is archived under ``_replaced``, which Spark's readers skip. A failed write leaves the
    previous result in place. The swap is not atomic: there is briefly no result between the two moves.
    """
    current_path = f"{folder}/{CURRENT_FOLDER_NAME}"
    run_id = uuid.uuid4().hex
    current_exists = files.exists(spark, current_path)
    if current_exists and not files.is_file(spark, f"{current_path}/{MANIFEST}"):
        raise InputError(f"{current_path} is in the way, and is not an earlier result")
    staging_path = f"{folder}/_draft-{run_id}"
    write(staging_path)
    files.create_note(spark, f"{staging_path}/{MANIFEST}", json.dumps(metadata))
    if current_exists:
        files.move(spark, current_path, f"{folder}/_replaced/{run_id}")
    files.move(spark, staging_path, current_path)
    return Snapshot(current_path, metadata)


def get_fixed_path_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest ``publish_at_fixed_path`` snapshot in ``folder``, raising ``InputError`` if there is none."""
    current_path = f"{folder}/{CURRENT_FOLDER_NAME}"
    if not files.is_file(spark, f"{current_path}/{MANIFEST}"):
        raise InputError(f"nothing has been published in {folder}")
    return Snapshot(
        current_path, json.loads(files.read_text(spark, f"{current_path}/{MANIFEST}"))
    )


def _list_snapshot_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        filter(_SNAPSHOT_NAME_PATTERN.fullmatch, files.list_names(spark, folder)),
        reverse=True,
    )
