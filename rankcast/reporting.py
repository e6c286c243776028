"""Job diagnostics: table shapes, warnings, metrics and invalid input records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from rankcast.errors import StageError
from rankcast.storage import new_shared_path, store_table

log = logging.getLogger("rankcast")

MAX_LOGGED_EXAMPLES = 5


@dataclass(frozen=True)
class TableFinding:
    """A finding of unbounded size, stored in full in the Parquet table at ``path``."""

    row_count: int
    path: str
    examples: list[dict[str, Any]]


@dataclass
class Report:
    """A job's findings, keyed by title. Each is logged to the ``rankcast`` logger when it is recorded."""

    job: str
    findings: dict[str, Any] = field(default_factory=dict)

    def __getitem__(self, title: str) -> Any:
        return self.findings[title]

    def note(self, title: str, value: Any, level: int = logging.INFO) -> None:
        """Record a value under ``title`` and log it at ``level``."""
        self.findings[title] = value
        log.log(level, "%s: %s: %s", self.job, title, value)

    def warn(self, title: str, value: Any) -> None:
        """Record a warning about an issue that makes the result less reliable."""
        self.note(title, value, logging.WARNING)

    def table(self, title: str, summary_df: DataFrame) -> None:
        """Collect and record a DataFrame of bounded size, such as a top five or one row per column."""
        self.note(title, [row.asDict() for row in summary_df.collect()])

    def listing(self, title: str, issues_df: DataFrame) -> None:
        """Write a DataFrame of issues, of any size, to the shared folder and warn if it is not empty."""
        path = new_shared_path(issues_df.sparkSession, title)
        # Rebalance to avoid small files: otherwise every task that found an issue would write its own.
        stored_df = store_table(issues_df.hint("rebalance"), path)
        examples = [row.asDict() for row in stored_df.take(MAX_LOGGED_EXAMPLES)]
        row_count = (
            len(examples) if len(examples) < MAX_LOGGED_EXAMPLES else stored_df.count()
        )
        self.note(
            title,
            TableFinding(row_count, path, examples),
            logging.WARNING if examples else logging.INFO,
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Wrap any exception raised in the block in a ``StageError`` that names the job and stage."""
        log.debug("%s: %s", self.job, name)
        try:
            yield
        except Exception as error:
            raise StageError(f"{self.job} failed in stage '{name}': {error}") from error
