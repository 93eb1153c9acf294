"""Large fits use few, large partitions, since each task shuffles histograms at every tree level."""

from starcast.models.trees import MAX_ROWS_PER_TASK, default_partitions


def test_large_fits_add_partitions_only_at_row_limit():
    row_counts = (100, 60_000, 600_000, 6_000_000, 24_000_000, 24_000_001)
    assert list(map(default_partitions, row_counts)) == [2, 8, 24, 24, 24, 48]


def test_rows_per_task_never_exceed_limit():
    for row_count in (10**power + 1 for power in range(12)):
        assert row_count / default_partitions(row_count) <= MAX_ROWS_PER_TASK
