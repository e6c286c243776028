"""Feature pipeline for the ensemble: fit once on past songs, then transform any songs into a wide feature table."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rankcast.forecasts.podium import COUNTRY_FEATURES, SONG_RATIOS
from rankcast.functions.numbers import number
from rankcast.operators import features
from rankcast.operators.cleaning import (
    missing_columns,
    clean_songs,
    columns_of_kind,
    drop_missing,
    sentinels_to_null,
)
from rankcast.operators.encoding import (
    UNKNOWN,
    Dictionaries,
    apply_encoding,
    fit_dictionaries,
)
from rankcast.operators.history import (
    HISTORY_COLUMNS,
    attach_prior_stats,
    build_history_aggregates,
    finalize_history,
    compute_running_stats,
)
from rankcast.operators.imputation import Fills, fit_medians
from rankcast.operators.joins import lookup_join
from rankcast.operators.profiling import summarize_entities
from rankcast.parallel import run_concurrently
from rankcast.schema import AUDIO_MEASURES, ENTRY_KEY, OUTCOME_COLUMNS
from rankcast.sources.published import Snapshot, publish, require_snapshot
from rankcast.storage import materialize

# Features that leak the target. Only finalists have a position in the final's running order,
# and country statistics include the song's own result.
OUTCOME_FEATURES = (
    *OUTCOME_COLUMNS,
    "winner",
    "place",
    "qualified",
    "made_to_final",
    "final_total_points_filled",
    "final_draw_position",
    "early_final_position",
    "late_final_position",
    *HISTORY_COLUMNS,
    *COUNTRY_FEATURES,
    *SONG_RATIOS,
    "consistency",
)

# Outcome columns that some sources store as strings; excluded from label encoding.
_UNENCODED_COLUMNS = ("winner", "place")

_ROW_FEATURES = (
    features.draw_flags,
    features.age_flags,
    features.binary_flags,
    features.backing_counts,
    features.finalist_flags,
    features.language_flags,
    features.style_flags,
    features.performer_flags,
    features.semi_flags,
)


def build_song_overview(songs: DataFrame) -> DataFrame:
    """Extend ``summarize_entities`` with per-country history aggregates, ``first_year`` and a count of song ``keys``."""
    year_col = (
        number(songs, "year") if "year" in songs.columns else lit(None).cast("bigint")
    )
    key_count = count(ENTRY_KEY if ENTRY_KEY in songs.columns else lit(None))
    return summarize_entities(
        songs,
        *build_history_aggregates(songs),
        F.min(year_col).alias("first_year"),
        key_count.alias("keys"),
    )


@dataclass(frozen=True)
class SongFeatures:
    """Feature state fitted on past songs. ``history`` is None if they lack ``country`` or ``final_place``."""

    medians: Fills
    dictionaries: Dictionaries
    first_year: float | None
    history: DataFrame | None
    records: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        songs: DataFrame,
        approximate_medians: bool = False,
        overview: DataFrame | None = None,
        earlier_record: bool = False,
    ) -> "SongFeatures":
        """Fit the components concurrently, each on its own columns. A precomputed ``overview`` saves a scan.

        ``earlier_record`` adds each country's results from prior years, which never include the song's own result.
        """
        cleaned_df = clean_songs(songs)
        text_cols = [
            name
            for name in columns_of_kind(cleaned_df, "text")
            if name not in _UNENCODED_COLUMNS
        ]
        medians, dictionaries, country_stats = run_concurrently(
            songs.sparkSession,
            lambda: fit_medians(songs, AUDIO_MEASURES, approximate_medians),
            lambda: fit_dictionaries(cleaned_df, text_cols, UNKNOWN),
            lambda: build_song_overview(songs) if overview is None else overview,
        )
        history = running_stats = None
        if not missing_columns(songs, ["country", "final_place"]):
            valid_country_stats = drop_missing(
                sentinels_to_null(country_stats), ["entity"]
            )
            history = finalize_history(valid_country_stats).select(
                col("entity").alias("country"), *HISTORY_COLUMNS
            )
        if earlier_record and not missing_columns(songs, ["country", "year"]):
            running_stats = materialize(compute_running_stats(cleaned_df))
        return cls(
            medians,
            dictionaries,
            country_stats.agg(F.min("first_year")).first()[0],
            history,
            running_stats,
        )

    def transform(self, songs: DataFrame) -> DataFrame:
        """Clean the songs and add flags, period features, label encodings and country history."""
        df = apply_encoding(clean_songs(songs), self.dictionaries)
        if self.history is not None and "country" in df.columns:
            df = lookup_join(df, self.history, ["country"])
        if self.records is not None and not missing_columns(df, ["country", "year"]):
            df = attach_prior_stats(df, self.records)
        # Derive the remaining features after the joins so that any shuffle moves fewer columns.
        for transform_fn in (self.medians.transform, *_ROW_FEATURES):
            df = transform_fn(df)
        return features.add_period_features(df, self.first_year)

    def needed_for(self, feature_names: Collection[str]) -> "SongFeatures":
        """Return a copy with only the lookups ``feature_names`` require. Spark prunes unused columns but not joins."""
        encoded_cols = (
            name
            for name in self.dictionaries.sizes
            if f"{name}_encoded" in feature_names
        )
        return replace(
            self,
            dictionaries=self.dictionaries.only(*encoded_cols),
            history=(
                self.history
                if any(name in HISTORY_COLUMNS for name in feature_names)
                else None
            ),
            records=(
                self.records
                if any(name.startswith("earlier_") for name in feature_names)
                else None
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> Snapshot:
        """Publish the fitted state to ``folder`` as a snapshot."""

        def write(path: str) -> None:
            self.dictionaries.save(spark, f"{path}/dictionaries")
            if self.history is not None:
                self.history.write.parquet(f"{path}/history")
            if self.records is not None:
                self.records.write.parquet(f"{path}/records")

        metadata = {
            "medians": dict(self.medians.values),
            "first_year": self.first_year,
            "has_history": self.history is not None,
            "has_records": self.records is not None,
        }
        return publish(spark, folder, write, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SongFeatures":
        """Load the fitted state from the latest snapshot in ``folder``."""
        snapshot = require_snapshot(spark, folder)
        metadata = snapshot.facts
        return cls(
            Fills(metadata["medians"]),
            Dictionaries.load(spark, f"{snapshot.path}/dictionaries"),
            metadata["first_year"],
            (
                spark.read.parquet(f"{snapshot.path}/history")
                if metadata["has_history"]
                else None
            ),
            (
                spark.read.parquet(f"{snapshot.path}/records")
                if metadata.get("has_records")
                else None
            ),
        )
