"""Streaming results match batch results regardless of micro-batch boundaries, file order and restarts."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabsieve.cli import main
from tabsieve.models.logistic import PlainLogistic
from tabsieve.operators.lookup import HASH_TABLE_SETTING
from tabsieve.operators.thresholds import REPORT_COLUMNS
from tabsieve.plans import inputs, streams
from tabsieve.session import settings
from tabsieve.streaming import actions, runner, scores, tables
from tabsieve.streaming.runner import Pace
from tabsieve.streaming.tables import AppendTable, SnapshotTable, UpsertTable
from tests import odd_rows
from tests.helpers import (
    make_action_line,
    with_arrival_times,
    to_arrow_table,
    assert_matches_sql,
    assert_one_shared_parse,
    assert_same_rows,
    numbered,
    make_posting_line,
    run_sql,
    write_tables,
    write_text,
)

NUM_FILES = 4
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each stream's start function to (source table, static tables, output reader, reference SQL).
STREAMS = {
    actions.start_enrichment: (
        "action_log",
        ["schools", "job_postings"],
        lambda spark, output_dir: actions.enriched_table(output_dir).read(spark),
        streams.ENRICHED_LINES_SQL,
    ),
    actions.start_log_health: (
        "action_log",
        [],
        lambda spark, output_dir: actions.health_table(output_dir).read(spark),
        streams.LOG_HEALTH_SQL,
    ),
    actions.start_daily_counts: (
        "action_log",
        ["job_postings"],
        lambda spark, output_dir: actions.daily_counts_table(output_dir).read(spark),
        streams.DAILY_COUNTS_SQL,
    ),
    scores.start_scoring: (
        "test_lines",
        ["saved_models"],
        lambda spark, output_dir: scores.scores_table(output_dir)
        .read(spark)
        .drop("model_id"),
        streams.LATEST_MODEL_SCORES_SQL,
    ),
    scores.start_threshold_report: (
        "test_lines",
        ["saved_models"],
        lambda spark, output_dir: scores.report_table(output_dir)
        .read(spark)
        .select(*REPORT_COLUMNS),
        streams.LATEST_MODEL_REPORT_SQL,
    ),
    scores.start_user_scores: (
        "test_lines",
        ["saved_models"],
        lambda spark, output_dir: scores.user_scores_table(output_dir).read(spark),
        streams.USER_SCORES_SQL,
    ),
}


def write_stream_files(table, landing_dir, *file_indices):
    """Write interleaved slices of the table as Parquet files, so that rows arrive out of order."""
    landing_dir.mkdir(exist_ok=True)
    for index in file_indices:
        staging_path = landing_dir / f"_{index}"
        pq.write_table(
            to_arrow_table(table, odd_rows.TABLES[table][index::NUM_FILES]),
            staging_path,
        )
        staging_path.rename(landing_dir / f"{index}.parquet")


def start_and_die_in_second_batch(rows, store, *arguments):
    """Start a query that fails at the worst point: after writing batch 1, but before Spark commits it."""

    def write_then_fail(batch_df, batch_id):
        store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    return runner.start(rows, write_then_fail, *arguments)


@pytest.mark.parametrize("start", STREAMS, ids=lambda start: start.__name__)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, start
):
    table, static_tables, read_output, expected_sql = STREAMS[start]
    landing_dir = tmp_path / "landing.parquet"
    output_dir = str(tmp_path / "output")
    args = (
        spark,
        str(landing_dir),
        *(f"{odd_dir}/{name}.parquet" for name in static_tables),
        output_dir,
        ONE_FILE_PER_BATCH,
    )

    write_stream_files(table, landing_dir, 3, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(f"{start.__module__}.start", start_and_die_in_second_batch)
        start(*args).awaitTermination()

    write_stream_files(table, landing_dir, 2, 0)
    resumed_query = start(*args)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2, 3]
    start(*args).awaitTermination()
    assert_matches_sql(read_output(spark, output_dir), expected_sql, odd_dir)


@pytest.mark.parametrize(
    "start",
    [actions.start_enrichment, actions.start_daily_counts],
    ids=["enrich", "daily"],
)
def test_joins_small_batches_with_tables_too_large_to_broadcast(spark, tmp_path, start):
    unused_ids = list(map(str, range(5000, 10_000)))
    large_tables = {
        "job_postings": numbered(
            [
                *odd_rows.POSTING_LINES,
                *(make_posting_line(job_id, "236") for job_id in unused_ids),
            ]
        ),
        "schools": [
            *odd_rows.SCHOOLS,
            *((school_id, None, None, "236") for school_id in unused_ids),
        ],
    }
    data_dir = write_tables(tmp_path, **odd_rows.TABLES | large_tables)
    output_dir = str(tmp_path / "output")
    table, static_tables, read_output, expected_sql = STREAMS[start]
    with settings(spark, {HASH_TABLE_SETTING: "20000"}):
        start(
            spark,
            *(f"{data_dir}/{name}.parquet" for name in (table, *static_tables)),
            output_dir,
        ).awaitTermination()
    assert_matches_sql(read_output(spark, output_dir), expected_sql, data_dir)


@pytest.mark.parametrize("start", STREAMS, ids=lambda start: start.__name__)
def test_each_batch_is_read_once(spark, odd_dir, tmp_path, no_broadcasts, start):
    table, static_tables, _, _ = STREAMS[start]
    query = start(
        spark,
        *(f"{odd_dir}/{name}.parquet" for name in (table, *static_tables)),
        str(tmp_path),
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        len(odd_rows.TABLES[table])
    ]


def test_enriched_and_rejected_lines_share_one_parse(spark, odd_dir, stored_plans):
    streams.stream_enrich_actions(spark, odd_dir)
    assert_one_shared_parse(stored_plans)


def test_null_and_duplicate_lines_are_enriched_or_rejected_individually(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, action_log=odd_rows.LOG_WITH_NULLS)
    output_dir = str(tmp_path / "output")
    paths = (
        f"{data_dir}/{name}.parquet"
        for name in ("action_log", "schools", "job_postings")
    )
    actions.start_enrichment(spark, *paths, output_dir).awaitTermination()
    expected_enriched = [
        (line_id, None, None, None, "0", "1", "100", "10", "view")
        for line_id in (1, 1, None)
    ]
    assert_same_rows(
        actions.enriched_table(output_dir).read(spark).collect(), expected_enriched
    )
    assert_same_rows(
        actions.rejected_table(output_dir).read(spark).collect(),
        odd_rows.LOG_WITH_NULLS_REJECTS,
    )


@pytest.fixture
def lines_per_task(spark, monkeypatch):
    """Record the maximum number of lines cached by a task in each batch, with files split as on a single core."""
    original_numbered = runner.numbered
    max_partition_sizes = []

    def numbered_spy(batch_df, **options):
        max_partition_sizes.append(
            batch_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_numbered(batch_df, **options)

    monkeypatch.setattr(runner, "numbered", numbered_spy)
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "4m",
        },
    ):
        yield max_partition_sizes


def write_backlog(log_dir, num_files):
    """Write an action log of `num_files` Parquet files with one synthetic line each and return its path."""
    log_dir.mkdir()
    for index, row in enumerate(with_arrival_times([make_action_line()] * num_files)):
        pq.write_table(
            to_arrow_table("action_log", [row]), log_dir / f"{index}.parquet"
        )
    return str(log_dir)


@pytest.mark.parametrize(
    ("files", "split_size", "expected"), [(8, "128m", 4), (24, "128m", 4), (8, "1m", 1)]
)
def test_backlog_increases_task_count_not_task_size(
    spark, tmp_path, lines_per_task, files, split_size, expected
):
    data_dir = write_tables(tmp_path)
    output_dir = str(tmp_path / "output")
    static_paths = (f"{data_dir}/schools.parquet", f"{data_dir}/job_postings.parquet")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        actions.start_enrichment(
            spark,
            write_backlog(tmp_path / "log.parquet", files),
            *static_paths,
            output_dir,
        ).awaitTermination()
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size
    assert lines_per_task == [expected]
    assert actions.enriched_table(output_dir).read(spark).count() == files


def test_daily_counts_aggregate_backlog_in_small_tasks(spark, tmp_path, lines_per_task):
    data_dir = write_tables(
        tmp_path, job_postings=numbered([make_posting_line("100", "201")])
    )
    output_dir = str(tmp_path / "output")
    log_path = write_backlog(tmp_path / "log.parquet", 24)
    actions.start_daily_counts(
        spark, log_path, f"{data_dir}/job_postings.parquet", output_dir
    ).awaitTermination()
    assert lines_per_task == [4]
    assert actions.daily_counts_table(output_dir).read(spark).collect() == [
        (date(2024, 3, 1), "201", 24)
    ]


def test_query_is_listed_as_active_in_calling_session(spark, tmp_path):
    log_path = write_backlog(tmp_path / "log.parquet", 1)
    output_dir = str(tmp_path / "output")
    query = actions.start_log_health(spark, log_path, output_dir, Pace(every_seconds=1))
    try:
        query.processAllAvailable()
        assert query.id in [active_query.id for active_query in spark.streams.active]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "start",
    [scores.start_threshold_report, scores.start_user_scores],
    ids=["report", "users"],
)
def test_restart_with_different_model_fails_without_corrupting_state(
    spark, odd_dir, tmp_path, start
):
    table, _, read_output, expected_sql = STREAMS[start]
    landing_dir = tmp_path / "landing.parquet"
    output_dir = str(tmp_path / "output")
    write_stream_files(table, landing_dir, 0, 1)
    start(
        spark, str(landing_dir), f"{odd_dir}/saved_models.parquet", output_dir
    ).awaitTermination()
    write_stream_files(table, landing_dir, 2, 3)
    for new_or_modified_model_id in (20, 5):
        write_tables(
            tmp_path, saved_models=[(new_or_modified_model_id, [0.5] * 9, 0.0, None)]
        )
        with pytest.raises(
            ValueError, match="has scored with model 5-.*new output folder"
        ):
            start(
                spark, str(landing_dir), f"{tmp_path}/saved_models.parquet", output_dir
            )
    start(
        spark, str(landing_dir), f"{odd_dir}/saved_models.parquet", output_dir
    ).awaitTermination()
    assert_matches_sql(read_output(spark, output_dir), expected_sql, odd_dir)


def test_snapshot_stays_readable_during_next_write(spark, tmp_path, monkeypatch):
    table = SnapshotTable(str(tmp_path), slots=2)
    write_parquet = tables.write_parquet
    row_counts = []
    table.replace(spark.range(1), 0)

    def write_and_read(rows, path):
        write_parquet(rows, path)
        row_counts.append(table.read(spark).count())

    monkeypatch.setattr(tables, "write_parquet", write_and_read)
    for batch_id in (1, 2, 2, 3):
        table.replace(spark.range(batch_id + 1), batch_id)
    assert [*row_counts, table.read(spark).count()] == [1, 2, 3, 4]


def test_running_stream_ingests_new_files_and_rejects_malformed_lines(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing.parquet"
    output_dir = str(tmp_path / "output")
    write_stream_files("action_log", landing_dir)
    static_paths = (f"{odd_dir}/schools.parquet", f"{odd_dir}/job_postings.parquet")
    query = actions.start_enrichment(
        spark, str(landing_dir), *static_paths, output_dir, Pace(every_seconds=1)
    )
    try:
        for file_indices in ((0, 1), (2, 3)):
            write_stream_files("action_log", landing_dir, *file_indices)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        actions.enriched_table(output_dir).read(spark),
        streams.ENRICHED_LINES_SQL,
        odd_dir,
    )
    _, rejects = run_sql(inputs.ENRICHMENT_REJECTS_SQL, odd_dir)
    expected = [
        (line_id, reason, line)
        for source, line_id, reason, _, line in rejects
        if source == "action_log"
    ]
    assert_same_rows(actions.rejected_table(output_dir).read(spark).collect(), expected)


@pytest.mark.parametrize(
    "start",
    [
        actions.start_enrichment,
        actions.start_daily_counts,
        scores.start_scoring,
        scores.start_threshold_report,
    ],
    ids=lambda start: start.__name__,
)
def test_stream_supports_text_file_source(
    spark, odd_dir, tmp_path, no_broadcasts, start
):
    table, static_tables, read_output, expected_sql = STREAMS[start]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    write_text(odd_dir, table, landing_dir)
    start(
        spark,
        str(landing_dir),
        *(f"{odd_dir}/{name}.parquet" for name in static_tables),
        output_dir,
    ).awaitTermination()
    sql_without_line_id = (
        f"SELECT COLUMNS(lambda name: name <> 'line_id') FROM ({expected_sql})"
    )
    assert_matches_sql(
        read_output(spark, output_dir).drop("line_id"), sql_without_line_id, odd_dir
    )


def test_text_line_arrival_time_is_file_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    (landing_dir / "log").write_text(f"{make_action_line()}\n{make_action_line()}\n\n")
    modified_at = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)
    os.utime(landing_dir / "log", (modified_at.timestamp(), modified_at.timestamp()))
    actions.start_log_health(spark, str(landing_dir), output_dir).awaitTermination()
    expected = [
        (modified_at.date(), 23, "kept", 2),
        (modified_at.date(), 23, "too_few_fields", 1),
    ]
    assert_same_rows(actions.health_table(output_dir).read(spark).collect(), expected)


def test_all_streams_run_concurrently_with_shared_output_dir(spark, odd_dir, tmp_path):
    queries = [
        start(
            spark,
            *(f"{odd_dir}/{name}.parquet" for name in (table, *static_tables)),
            str(tmp_path),
        )
        for start, (table, static_tables, _, _) in STREAMS.items()
    ]
    for query, (_, _, read_output, expected_sql) in zip(queries, STREAMS.values()):
        query.awaitTermination()
        assert_matches_sql(read_output(spark, str(tmp_path)), expected_sql, odd_dir)
    for suffix_pair in (("actions", "by_daily_counts"), ("features", "by_user_scores")):
        assert_same_rows(
            *(
                spark.read.parquet(f"{tmp_path}/rejected_{suffix}").collect()
                for suffix in suffix_pair
            )
        )


def test_stateful_aggregation_limits_state_partitions_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        query = actions.start_log_health(
            spark, f"{odd_dir}/action_log.parquet", str(tmp_path)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2


def test_files_are_processed_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for year in (2024, 2004):
        (landing_dir / str(year)).write_text(make_action_line())
        os.utime(
            landing_dir / str(year), (0, datetime(year, 3, 1, tzinfo=UTC).timestamp())
        )
        actions.start_log_health(spark, str(landing_dir), output_dir).awaitTermination()
    assert sorted(
        row.arrival_day.year
        for row in actions.health_table(output_dir).read(spark).collect()
    ) == [2004, 2024]


def test_stream_scores_with_saved_model_and_its_feature_layout(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    model_path = str(tmp_path / "model")
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    PlainLogistic((1.0, -1.0)).save(spark, model_path)
    for name, text in {
        "first": "a\t1\t2\t2\nshort\t1\t2\n",
        "second": "b\t7\t900\t0\nlong\t1\t2\t3\t4\n",
    }.items():
        (landing_dir / name).write_text(text)
        main(["stream-model", str(landing_dir), model_path, output_dir])
    expected_scores = [(1, "a", 1, 0.5), (10**11 + 1, "b", 7, 1)]
    assert (
        sorted(scores.scores_table(output_dir).read(spark).collect()) == expected_scores
    )
    rejected_rows = scores.rejected_table(output_dir).read(spark).collect()
    reject_locations = sorted(
        (row.reason, Path(row.file).name, row.line_number) for row in rejected_rows
    )
    assert reject_locations == [
        ("too_few_fields", "first", 2),
        ("too_many_fields", "second", 2),
    ]


def test_user_scores_require_source_with_known_line_order(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Parquet table"):
        scores.start_user_scores(
            spark,
            str(tmp_path),
            f"{odd_dir}/saved_models.parquet",
            str(tmp_path / "out"),
        )


@pytest.fixture
def counts(tmp_path):
    return UpsertTable(
        str(tmp_path),
        lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n")),
        compact_every=2,
    )


def make_batch_df(spark, batch_id):
    """Return a batch that inserts one new key and increments the count for key 0."""
    return spark.createDataFrame([(0, 1), (batch_id + 1, 1)], "id bigint, n bigint")


def test_upsert_table_stays_correct_with_bounded_storage_over_many_batches(
    spark, counts
):
    for batch_id in range(10):
        counts.upsert(make_batch_df(spark, batch_id), batch_id)
        expected = {0: batch_id + 1} | dict.fromkeys(range(1, batch_id + 2), 1)
        assert sorted(counts.read(spark).collect()) == sorted(expected.items())
    assert len(list(Path(counts.path).iterdir())) == 4
    assert spark.read.parquet(f"{counts.path}/slot-1").count() == 2


@pytest.mark.parametrize("last", [4, 5], ids=["whole table", "changes only"])
def test_uncommitted_upsert_is_invisible_and_retry_is_idempotent(
    spark, counts, monkeypatch, last
):
    for batch_id in range(last):
        counts.upsert(make_batch_df(spark, batch_id), batch_id)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "leave_marker", lambda *_: None)
        counts.upsert(make_batch_df(spark, last), last)
    assert min(counts.read(spark).collect()) == (0, last)
    for _ in range(2):
        counts.upsert(make_batch_df(spark, last), last)
        assert min(counts.read(spark).collect()) == (0, last + 1)


def test_upsert_table_rejects_stale_batch_id_after_checkpoint_loss(spark, counts):
    for batch_id in range(2):
        counts.upsert(make_batch_df(spark, batch_id), batch_id)
    with pytest.raises(ValueError, match="cannot take batch 0"):
        counts.upsert(make_batch_df(spark, 0), 0)


def test_append_table_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = AppendTable(str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(3), batch_id)
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.append(spark.range(6), 0)
    assert table.read(spark).count() == 6
