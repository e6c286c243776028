"""Tests for categorical encoding: fitting dictionaries, encoding new data, decoding and one-hot encoding."""

from rankcast.operators import encoding, joins
from rankcast.operators.candidates import build_mean_candidates
from rankcast.operators.imputation import Fills
from tests.support import collect_as_dict, get_physical_plan, collect_sorted_rows, table


def test_label_encode_assigns_codes_in_sorted_order_and_round_trips(songs):
    encoded_df, dictionaries = encoding.label_encode(songs, "country")
    assert collect_as_dict(encoded_df, "country_encoded", "country") == dict(
        enumerate(["Atlantis", "Italy", "Malta", "Norway", "Sweden"])
    )
    decoded_df = encoding.decode_labels(
        encoded_df, dictionaries, "country", "country_encoded", "decoded"
    )
    assert decoded_df.filter("decoded = country").count() == 8


def test_null_is_encoded_only_when_placeholder_is_given(songs):
    assert (
        collect_as_dict(
            encoding.label_encode(songs, "gender")[0], "gender", "gender_encoded"
        )[None]
        is None
    )
    assert (
        collect_as_dict(
            encoding.label_encode(songs, "gender", "H")[0], "gender", "gender_encoded"
        )[None]
        == 2
    )


def test_saved_dictionaries_encode_new_data(spark, songs, tmp_path):
    encoded_df, fitted = encoding.encode_strings(songs, exclude=["bpm"], markers=["-"])
    assert "bpm_encoded" not in encoded_df.columns
    fitted.save(spark, str(tmp_path))
    loaded = encoding.Dictionaries.load(spark, str(tmp_path))
    new_df = table(spark, "gender string", ["Male", "Choir", "-", None])
    assert collect_as_dict(
        encoding.apply_encoding(new_df, loaded), "gender", "gender_encoded"
    ) == {
        "Male": 2,
        "Choir": 0,
        "-": 4,
        None: 4,
    }


def test_broadcasts_only_dictionaries_within_size_threshold(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(6000).selectExpr(
        "string(id % 2) AS few", "if(id % 3 = 0, NULL, string(id)) AS many"
    )
    encoded_df, _ = encoding.encode_strings(df)
    assert get_physical_plan(encoded_df).count("SortMergeJoin") == 1
    values = sorted({row.many or "Unknown" for row in df.collect()})
    expected_codes = {value: code for code, value in enumerate(values)}
    result = encoded_df.collect()
    assert len(result) == 6000
    assert all(
        (row.few_encoded, row.many_encoded)
        == (int(row.few), expected_codes[row.many or "Unknown"])
        for row in result
    )


def test_one_hot_encode_is_case_sensitive(spark):
    countries = table(spark, "country string", ["a", "A", None])
    dictionaries = encoding.fit_dictionaries(countries, ["country"])
    one_hot_df = encoding.one_hot_encode(countries, dictionaries, "country")
    assert collect_as_dict(one_hot_df, "country", "indicators") == {
        "A": [1, 0],
        "a": [0, 1],
        None: [0, 0],
    }
    assert collect_sorted_rows(
        encoding.indicator_names(dictionaries, "country", "Is")
    ) == [(0, "Is_A"), (1, "Is_a")]


def test_mean_candidates_zero_other_features_containing_entity_name(songs):
    dictionaries = encoding.fit_dictionaries(songs, ["country"])
    means = Fills({"country": 2.5, "age": 30.0, "host_country": 0.4})
    candidates = build_mean_candidates(
        songs.filter("year = 2020"), "country", dictionaries, means
    )
    assert [row.asDict() for row in candidates.collect()] == [
        {"country": "Atlantis", "country_code": 0, "age": 30, "host_country": 0}
    ]


def test_unused_column_is_pruned_between_dictionary_joins(spark, no_broadcast):
    df = spark.range(900).selectExpr(
        "id AS unread", "string(id % 2) AS artist", "string(id % 3) AS title"
    )
    encoded_df = encoding.encode_strings(df.repartition(3))[0].select(
        "artist_encoded", "title_encoded"
    )
    plan_between_joins = get_physical_plan(encoded_df).split("SortMergeJoin")[1]
    assert "unread" not in plan_between_joins
    assert collect_sorted_rows(encoded_df) == sorted((i % 2, i % 3) for i in range(900))
