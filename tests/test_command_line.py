"""End-to-end tests of the CLI commands, from raw input files to results."""

import csv
import json
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast import cli
from starcast.jobs.prediction import QUARANTINE_SUFFIX, evaluate_prediction_file
from starcast.plans.catalog import build_equivalent_sql
from starcast.sources.schemas import JSON_TEXT, RECORD_TABLES
from starcast.sources.store import Store
from tests.builders import user, write_lines
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def raw(data_dir, tmp_path_factory) -> Path:
    """Export the shared Parquet tables as the equivalent raw JSON Lines and CSV files."""
    folder = tmp_path_factory.mktemp("raw")

    def read_rows(name: str) -> list[dict]:
        rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist(
            maps_as_pydicts="strict"
        )
        return sorted(rows, key=lambda row: row.pop("line_no", 0))

    for table in RECORD_TABLES:
        json_fields = [field.name for field in table.fields if field.kind == JSON_TEXT]
        records = [
            row | {name: json.loads(row[name] or "null") for name in json_fields}
            for row in read_rows(table.name)
        ]
        write_lines(
            folder / table.file_name, [json.dumps(row, default=str) for row in records]
        )
    for name in ("train", "test"):
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, ["business_id", "stars", "user_id"])
            writer.writeheader()
            writer.writerows(read_rows(f"{name}_pairs"))
    return folder


@pytest.fixture(scope="module")
def run(spark):
    def run_command(*argv) -> None:
        args = cli.parse_arguments(list(map(str, argv)))
        args.command(spark, args)

    return run_command


@pytest.fixture(scope="module")
def small(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def model(run, small, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("model")
    run("train", small, path, "--trees", 2)
    return path


def read_csv(path: Path) -> list[dict]:
    return list(csv.DictReader(path.read_text("utf-8").splitlines()))


def test_predict_writes_one_line_per_pair_in_order_and_beats_mean_baseline(
    spark, run, raw, tmp_path
):
    output = tmp_path / "predictions.csv"
    output.write_text("an earlier result")
    run("predict", raw, raw / "test.csv", output, "--trees", 5)

    predictions = read_csv(output)
    test_pairs = read_csv(raw / "test.csv")
    assert list(predictions[0]) == ["user_id", "business_id", "prediction"]
    for column in ("user_id", "business_id"):
        assert [row[column] for row in predictions] == [
            row[column] for row in test_pairs
        ]
    assert all(
        re.fullmatch(r"[1-4]\.\d\d|5\.00", row["prediction"]) for row in predictions
    )
    assert (
        evaluate_prediction_file(spark, str(output), str(raw / "test.csv")).first().rmse
        < 1
    )
    quarantine = Store.open(spark, f"{output}{QUARANTINE_SUFFIX}")
    assert all(
        quarantine.read(name).count()
        for name in ("unrated_pairs", "rejected_site_users")
    )


def test_score_and_recommend_run_with_saved_model(spark, run, small, model, tmp_path):
    run("score", model, small, small / "csv_lines.parquet", tmp_path / "scores")
    assert list(tmp_path.glob("scores/file_name=*/part-*"))
    run("recommend", model, small, tmp_path / "lists")
    assert Store.open(spark, tmp_path / "lists").read("recommendations").count() > 0


def test_batch_and_streaming_predictions_match(spark, run, small, model, tmp_path):
    pairs = small / "test_pairs.parquet"
    batch_dir, features_dir, stream_dir = map(
        tmp_path.joinpath, ("stored", "features", "streamed")
    )
    run("build-feature-store", small, pairs, batch_dir, "--model", model)
    run("rescore", model, batch_dir)
    run("publish-features", small, features_dir, "--model", model)
    run("stream-scores", pairs, model, features_dir, stream_dir)
    expected = Store.open(spark, batch_dir).read("predictions")
    actual = Store.open(spark, stream_dir).read("predictions")
    assert_same_rows(actual.select(*expected.columns), expected)


def test_batch_loads_and_streams_share_a_store(spark, run, small, tmp_path):
    run("load-pairs", small / "csv_lines.parquet", tmp_path)
    run("ingest", small / "json_lines.parquet", tmp_path)
    run("stream", "users", small / "site_users.parquet", tmp_path)
    run("stream-errors", small / "reviews.parquet", small, tmp_path)
    store = Store.open(spark, tmp_path)
    for table in ("pairs", "quarantine", "user_profiles", "monthly_error"):
        assert not store.read(table).isEmpty()


def test_apply_delivery_upserts_into_existing_table(spark, run, raw, tmp_path):
    write_lines(
        tmp_path / "delivery" / "user.json", [user("new", fans=1), user("new", fans=2)]
    )
    run("build", "user-profiles", raw, tmp_path / "store")
    run("apply-delivery", tmp_path / "delivery", tmp_path / "store")
    profiles = Store.open(spark, tmp_path / "store").read("user_profiles")
    assert profiles.filter("user_id = 'new'").first().fans == 2


def test_named_query_runs_on_raw_files(spark, run, raw, database, tmp_path):
    run("query", "photo_counts", raw, "--save", tmp_path / "counts")
    expected = database.execute(build_equivalent_sql("photo_counts")).fetchall()
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), expected)


def test_field_names_can_be_mapped_on_the_command_line(spark, run, tmp_path):
    write_lines(tmp_path / "checkin.json", [{"business_id": "b", "time": {"Mon-9": 2}}])
    run(
        "--field",
        "checkin.json:time_slots=time",
        "build",
        "checkin-summary",
        tmp_path,
        tmp_path,
    )
    assert (
        Store.open(spark, tmp_path).read("checkin_summary").first().checkin_total == 2
    )
