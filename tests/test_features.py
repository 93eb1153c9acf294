"""Test feature vectors built from raw files against hand-computed values."""

import math

import pytest

from starcast.jobs import tables as table_jobs
from starcast.operators import attributes, profiles
from starcast.operators.features import FeatureSpace, FeatureTables
from starcast.operators.pairs import select_rated_pairs
from starcast.sources.inputs import InputFolder, SourceTables
from starcast.sources.schemas import BUSINESSES, RECORD_TABLES, TRAIN_PAIRS
from tests.builders import (
    business,
    get_executed_plan,
    make_df,
    pair,
    tip,
    user,
    write_lines,
)
from tests.compare import assert_same_rows

SCORED_SCHEMA = "label double, prediction double"

MU = 3.45
EXPECTED_USER_FEATURES = {
    "u1": [
        4.2,
        20,
        5,
        1,
        2,
        10,
        2,
        10,
        1,
        2,
        3,
        4,
        5,
        6,
        3,
        math.log(11),
        2,
        0.25,
        0.5,
    ],
    "u2": [2, 0, 3, 0, 0, 4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3, 4],
    "u9": [MU] + [0] * 18,
}
EXPECTED_BUSINESS_FEATURES = {
    "b1": [10, 4, 1, 1, 0, 2, 1, 20, 10, 2, 5, 1, 2.5, 3, 3, 4, 12, 5, 2],
    "b2": [30, 3, 0, 0, 0, 3, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0],
    "b9": [0, MU, 0, 0, 0, 0, 0, 69, 69, 69, 20, 69, 20, 0, 0, 0, 0, 0, 0],
    "b8": [0, MU] + [0] * 17,
}
RATINGS = [
    ("u1", "b1", 5),
    ("u1", "b1", 5),
    ("u2", "b2", 2),
    ("u9", "b1", 4),
    ("u1", "b9", 3),
    ("u9", "b8", 1),
]


@pytest.fixture(scope="module")
def raw_inputs(spark, tmp_path_factory) -> InputFolder:
    compliments = ("funny", "cool", "photos", "writer", "hot", "note")
    b1_attrs = {"WiFi": "free", "Price": "2", "Parking": "{'lot': True}", "Kids": True}
    b2_attrs = "{'WiFi': 'no', 'Price': 3, 'Alcohol': 'full_bar', 'Kids': False}"
    b5_attrs = {"WiFi": "paid", "Parking": None}
    files = {
        "business.json": [
            business("b1", review_count=10, stars=4.0, attributes=b1_attrs),
            business("b2", review_count=30, stars=3.0, is_open=0, attributes=b2_attrs),
            business("b3", review_count=0, stars=5.0),
            business("b4", review_count=10, stars=2.0, attributes="None"),
            business("b5", review_count=20, stars=4.5, attributes=b5_attrs),
            business("b6", review_count=5, stars=1.0, attributes={}),
            business("b7", review_count=25, stars=4.0, attributes="{broken"),
            business("b1", review_count=None, stars=None),
        ],
        "user.json": [
            user("u1", fans=99),
            user(
                "u1",
                **{"average_stars": 4.2, "review_count": 20, "fans": 5},
                **{"funny": 1, "cool": 2, "useful": 10},
                **{
                    f"compliment_{name}": count
                    for count, name in enumerate(compliments, 1)
                },
                elite=["2021", "2022"],
                member_since="2023-12-22",
                friends=["u2", "u3", "u4"],
            ),
            user(
                "u2",
                average_stars=2.0,
                fans=3,
                useful=4,
                elite="2021, 2022",
                friends="u1, u3",
            ),
        ],
        "checkin.json": [
            {"business_id": "b1", "time_slots": {"Mon-9": 4, "Fri-20": 16}},
            {"business_id": "b9", "time_slots": {"Sat-1": 69}},
        ],
        "photo.json": [
            {"business_id": name, "photo_id": None} for name in ["b1"] * 3 + ["b2"]
        ],
        "tip.json": [
            tip("b1", "u1", likes=1, text="good"),
            tip("b1", "u1", likes=0, text="ok place"),
            tip("b1", "u2", likes=11, text="é😀!"),
        ],
        "site_train.csv": [
            "user_id,business_id,stars",
            *[",".join(map(str, rating)) for rating in RATINGS],
            "u1,b1,four",
        ],
    }
    folder = tmp_path_factory.mktemp("raw")
    for name, lines in files.items():
        write_lines(folder / name, lines)
    return InputFolder(spark, folder)


@pytest.fixture(scope="module")
def stored(raw_inputs, tmp_path_factory):
    return table_jobs.build_training_examples(
        raw_inputs, tmp_path_factory.mktemp("store")
    )


def test_global_mean_and_vocabulary_are_stored_with_examples(stored):
    assert table_jobs.read_feature_space(stored) == FeatureSpace(
        MU, ("Kids", "Parking", "Price", "WiFi")
    )


def test_every_rated_pair_has_expected_feature_vector(stored):
    examples = sorted(stored.read("training_examples").collect())
    assert [tuple(example[1:4]) for example in examples] == RATINGS
    for example in examples:
        expected = (
            EXPECTED_USER_FEATURES[example.user_id]
            + EXPECTED_BUSINESS_FEATURES[example.business_id]
        )
        assert list(example.features) == pytest.approx(expected)


def test_invalid_rows_are_quarantined_with_reason(stored):
    rejected = stored.read("rejected_businesses").select("line_no", "missing_fields")
    assert_same_rows(rejected, [(8, ["review_count", "stars"])])
    assert_same_rows(stored.read("unrated_pairs"), [(7, "u1", "b1", "four")])


def test_scoring_features_match_training_features(spark, raw_inputs, stored, tmp_path):
    training = stored.read("training_examples")
    pairs = training.select("line_no", "user_id", "business_id")
    store = table_jobs.build_scoring_examples(raw_inputs, pairs, tmp_path)
    scoring = store.read("scoring_examples")
    assert sorted(scoring.drop("label").collect()) == sorted(
        training.drop("label").collect()
    )
    assert scoring.filter("label IS NOT NULL").isEmpty()


def test_empty_source_tables_yield_default_features(spark):
    tables = FeatureTables.build(
        SourceTables(*[make_df(spark, [], table) for table in RECORD_TABLES])
    )
    pairs = select_rated_pairs(make_df(spark, [pair(None, None, 4)], TRAIN_PAIRS))
    assert (
        list(tables.examples(pairs).first().features)
        == [3.75] + [0] * 19 + [3.75] + [0] * 13
    )


def test_superseded_records_count_in_global_mean_but_not_in_profile(spark):
    versions = [
        business("b", review_count=10, stars=2.0),
        business("b", review_count=30, stars=4.0),
    ]
    records = make_df(spark, versions, BUSINESSES)
    assert profiles.compute_global_mean(records) == 3.5
    assert_same_rows(profiles.business_profiles(records), [("b", 2, 30, 4.0, 1, None)])


def test_vocabulary_keeps_attributes_at_min_support_in_code_point_order(spark):
    common = '{"b": 0, "😀": 0, "B": 0, "\\uff41": 0, "a": null, "Z": false}'
    attribute_jsons = [common] * 3 + ['{"rare": 1}'] * 2 + [None] * 15
    records = [
        business(f"b{i}", attributes=attrs) for i, attrs in enumerate(attribute_jsons)
    ]
    profiles_df = profiles.business_profiles(make_df(spark, records, BUSINESSES))
    expected = ("B", "Z", "a", "b", "ａ", "😀")
    assert attributes.learn_vocabulary(profiles_df) == expected
    assert_same_rows(
        attributes.index_vocabulary(
            attributes.compute_attribute_frequency(profiles_df)
        ),
        [(name, idx, 3) for idx, name in enumerate(expected)],
    )


def test_feature_space_rejects_mismatched_feature_order():
    saved = FeatureSpace(3.0, ("a",)).to_dict()
    with pytest.raises(ValueError, match="feature order"):
        FeatureSpace.from_dict({**saved, "features": saved["features"][::-1]})


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_examples_plan_runs_in_jvm_and_prunes_unused_columns(inputs):
    examples = FeatureTables.build(inputs.site()).examples(
        select_rated_pairs(inputs.read(TRAIN_PAIRS))
    )
    plan = get_executed_plan(examples)
    for forbidden_operator in (
        "Python",
        "Cartesian",
        "Broadcast",
        "Window",
        "SinglePartition",
    ):
        assert forbidden_operator not in plan
    for pruned_column in ("caption", "posted_at", "business_name", "categories"):
        assert pruned_column not in plan
