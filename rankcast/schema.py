"""Column groups and schemas of the contest tables."""

ENTRY_KEY = "entry_id"
CANDIDATE_KEY = "candidate_id"
FORECAST_YEAR = 2025

DESCRIPTIVE_COLUMNS = (
    "country",
    "artist_name",
    "song_name",
    "language",
    "style",
    "gender",
)
RUNNING_ORDER_COLUMNS = ("semi_final", "semi_draw_position", "final_draw_position")
YES_NO_COLUMNS = (
    "direct_qualifier_10",
    "host_10",
    "key_change_10",
    "instrument_10",
    "favourite_10",
)
AUDIO_MEASURES = (
    "bpm",
    "energy",
    "danceability",
    "happiness",
    "loudness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
)
BACKING_COUNTS = ("backing_dancers", "backing_singers", "backing_instruments")
RESULT_COLUMNS = (
    "final_place",
    "semi_place",
    "final_total_points",
    "semi_total_points",
)
VOTE_COLUMNS = (
    "final_televote_points",
    "final_jury_points",
    "semi_televote_points",
    "semi_jury_points",
    "final_televote_votes",
    "final_jury_votes",
)

# Known only after the show.
OUTCOME_COLUMNS = ("qualified_10", *RESULT_COLUMNS, *VOTE_COLUMNS)

# Known before the show, so training on them does not cause target leakage.
PRE_SHOW_FEATURES = ("age", "host_10", "favourite_10", *AUDIO_MEASURES, *BACKING_COUNTS)

# Source columns for an entry's points, in order of precedence.
POINTS_COLUMNS = ("final_total_points", "semi_total_points")

# Logically numeric columns, whether stored as numbers or as strings.
NUMERIC_COLUMNS = (
    "year",
    "age",
    *RUNNING_ORDER_COLUMNS,
    *YES_NO_COLUMNS,
    *AUDIO_MEASURES,
    *BACKING_COUNTS,
    *OUTCOME_COLUMNS,
)
INTEGER_COLUMNS = (
    "year",
    "host_10",
    "instrument_10",
    "favourite_10",
    *BACKING_COUNTS,
    *RESULT_COLUMNS,
    *VOTE_COLUMNS,
)
NUMERIC_TEXT_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in INTEGER_COLUMNS
)

# Song columns in schema order, excluding the primary key.
SONG_COLUMNS = ("year", *DESCRIPTIVE_COLUMNS, *NUMERIC_COLUMNS[1:])

# Column types of the three forecast sources, also used as the schema when a source is missing.
SOURCE_TYPES = {
    "entries": {
        ENTRY_KEY: "bigint",
        **{
            name: "bigint" if name in INTEGER_COLUMNS else "string"
            for name in SONG_COLUMNS
        },
    },
    "contests": {
        "year": "bigint",
        "host": "string",
        "date": "string",
        "semi_countries": "bigint",
        "final_countries": "bigint",
        "jury_countries_voting_final": "bigint",
        "televote_countries_voting_final": "bigint",
    },
    "countries": {"country": "string", "region": "string"},
}
ROSTER_TYPES = {
    "country": "string",
    "roster_position": "bigint",
    "direct_qualifier_10": "bigint",
    "region": "string",
}
