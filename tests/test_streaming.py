"""Test that streaming results match batch queries despite out-of-order input and restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starcast.jobs.tables import (
    build_business_profiles,
    build_tip_statistics,
    build_user_profiles,
)
from starcast.plans.catalog import build_equivalent_sql
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import BUSINESSES, JSON_LINES, REVIEWS, TIPS, USERS, Table
from starcast.sources.store import Store
from starcast.streaming import records, scoring
from starcast.streaming.runner import await_all, read_stream
from tests.builders import business, open_database, tip, user, write_parquet
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def database(awkward_dir):
    return open_database(awkward_dir)


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path) -> Callable:
    """Return a runner that streams a table in three shuffled micro-batches with injected faults.

    Each run fails just before or after publishing, except the last, which runs to completion.
    """
    original_publish = Store.publish

    def fail_before_publish(_store):
        raise InterruptedError

    def fail_after_publish(store):
        original_publish(store)
        raise InterruptedError

    def run(table: Table, start_queries: Callable) -> Store:
        rows = pq.read_table(Path(awkward_dir, f"{table.name}.parquet"))
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        source_dir = tmp_path / "arrivals"
        store_path = str(tmp_path / "store")
        source_dir.mkdir()
        for file_index in range(3):
            pq.write_table(
                rows.take(shuffled_indices[file_index::3]),
                source_dir / f"{file_index}.parquet",
            )

        def resume_stream():
            await_all(
                start_queries(
                    read_stream(spark, str(source_dir), table, files_per_batch=1),
                    store_path,
                )
            )

        for fault in (fail_after_publish, fail_before_publish, fail_after_publish):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Store, "publish", fault)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    resume_stream()
        resume_stream()
        return Store.open(spark, store_path)

    return run


def count(database, sql: str) -> int:
    return database.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_tip_statistics_match_batch_after_restarts(spark, run_with_stops, database):
    store = run_with_stops(TIPS, records.maintain_tip_statistics)
    assert_matches_sql(
        store.read("tip_statistics"), database, build_equivalent_sql("tip_statistics")
    )
    rejected_count = spark.read.parquet(
        store.path_of(records.REJECTED_TIPS_FOLDER)
    ).count()
    complete_count = count(database, build_equivalent_sql("complete_tips"))
    assert rejected_count + complete_count == count(database, "FROM tips")


def test_monthly_error_matches_batch_after_restarts(
    spark, awkward_dir, run_with_stops, database
):
    users_df, businesses_df = map(
        InputFolder(spark, awkward_dir).read, (USERS, BUSINESSES)
    )
    store = run_with_stops(
        REVIEWS,
        lambda reviews_df, store_path: scoring.monitor_monthly_error(
            reviews_df, users_df, businesses_df, store_path
        ),
    )
    monthly_error_df = store.read("monthly_error").select(
        *scoring.MONTHLY_ERROR_COLUMNS
    )
    assert_matches_sql(
        monthly_error_df, database, build_equivalent_sql("stream_monthly_error")
    )


def test_vocabulary_stream_resumes_from_batch_profiles_and_reports_changes(
    spark, tmp_path
):
    initial_businesses = [
        business("b1", attributes='{"Old": 1}'),
        business("b2", attributes='{"Kept": 1}'),
    ]
    write_parquet(tmp_path / "businesses.parquet", initial_businesses, BUSINESSES)
    store_path = build_business_profiles(
        InputFolder(spark, tmp_path), tmp_path / "store"
    ).root
    changed_flags = []
    for line_no in (10, 11):
        record = business("b1", line_no=line_no, attributes='{"New": 1}')
        write_parquet(
            tmp_path / "arrivals" / f"{line_no}.parquet", [record], BUSINESSES
        )
        stream_df = read_stream(spark, str(tmp_path / "arrivals"), BUSINESSES)
        await_all(records.maintain_vocabulary(stream_df, store_path))
        changed_flags.append(
            Store.open(spark, store_path).properties["vocabulary_changed"]
        )
    assert changed_flags == [True, False]
    support_df = records.read_attribute_support(Store.open(spark, store_path))
    assert_same_rows(support_df, [("Kept", 1, 2, 0), ("New", 1, 2, 1)])

    build_business_profiles(InputFolder(spark, tmp_path), store_path)
    write_parquet(tmp_path / "arrivals" / "more.parquet", [business("b3")], BUSINESSES)
    await_all(records.maintain_vocabulary(stream_df, store_path))
    support_df = records.read_attribute_support(Store.open(spark, store_path))
    assert_same_rows(support_df, [("Kept", 1, 3, 0), ("Old", 1, 3, 1)])


def test_tip_stream_rejects_statistics_written_by_batch_job(
    spark, awkward_dir, tmp_path
):
    inputs = InputFolder(spark, awkward_dir)
    store_path = build_tip_statistics(inputs, tmp_path).root
    with pytest.raises(FileExistsError):
        records.maintain_tip_statistics(
            read_stream(spark, inputs.parquet_path(TIPS), TIPS), store_path
        )


def test_stream_uses_rocksdb_state_store_regardless_of_session_config(spark, tmp_path):
    write_parquet(tmp_path / "arrivals" / "tips.parquet", [tip("b")], TIPS)
    tips_df = read_stream(spark, str(tmp_path / "arrivals"), TIPS)
    queries = records.maintain_tip_statistics(tips_df, str(tmp_path / "store"))
    await_all(queries)
    assert (
        "rocksdbSstFileSize" in queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
