"""Storage locations for persistent job artifacts: fitted parameters, models, exports and streaming checkpoints."""

import hashlib

from pyspark.sql import SparkSession

from rankcast.reporting import log
from rankcast.storage import new_shared_path, get_shared_folder


def resolve_state_folder(
    spark: SparkSession, folder: str | None, artifact_name: str
) -> str:
    """Return ``folder``, defaulting to a new path in the shared folder, and log the artifact's location."""
    folder = folder or new_shared_path(spark, artifact_name)
    log.info("%s kept in %s", artifact_name, folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, folder: str | None, artifact_name: str, data_dir: str
) -> str:
    """Like ``resolve_state_folder``, but default to a shared path that is stable across runs on one ``data_dir``."""
    digest = hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]
    output_folder = (
        folder
        or f"{get_shared_folder(spark)}/rankcast/{artifact_name.replace(' ', '-')}-{digest}"
    )
    return resolve_state_folder(spark, output_folder, artifact_name)
