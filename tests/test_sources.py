import gzip
import os
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tabsieve.models import training
from tabsieve.operators.features import FeatureLayout
from tabsieve.session import settings
from tabsieve.sources import lines, results
from tabsieve.sources.lines import (
    LOG_SCHEMA,
    read_lines,
    read_lines_without_stable_ids,
    repartition_if_needed,
)
from tabsieve.sources.scratch import (
    cached,
    checkpoint_eagerly,
    scratch_folder,
    get_checkpoint_dir,
)
from tests.helpers import assert_same_rows

# Synthetic values that tend to break delimited files.
EDGE_CASE_TEXTS = [
    "uid",
    "",
    " ",
    " a ",
    "\\N",
    "null",
    "a,b",
    '"',
    '""',
    '"a",b',
    "a\\",
    '\\"',
    "#a",
    "\0a",
    "访客",
]
EDGE_CASE_NUMBERS = [0.1 + 0.2, 1 / 3, 5e-324, 1.7976931348623157e308, -2.5e-9, 0.0]


def test_text_lines_are_read_verbatim(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b'"open\tquote\n\nwindows\t\r\nlast')
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress("packed\t投递\n".encode()))
    rows = read_lines(spark, str(tmp_path), LOG_SCHEMA).collect()
    assert sorted(row.line for row in rows) == [
        "",
        '"open\tquote',
        "last",
        "packed\t投递",
        "windows\t",
    ]
    assert len({row.line_id for row in rows}) == 5
    assert all(row.arrived_at for row in rows)


@pytest.mark.parametrize("split_size", ["100", "1m"])
def test_lines_are_numbered_by_file_and_position_for_any_split_size(
    spark, tmp_path, split_size
):
    files = {
        "a": ["same"] * 70 + ["x" * 500, ""],
        "b": [str(n) for n in range(400)],
        "empty": [],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("".join(text + "\n" for text in texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        df = read_lines(spark, str(tmp_path))
    expected = [
        (text, f"file:{tmp_path}/{name}", n)
        for name in files
        for n, text in enumerate(files[name], start=1)
    ]
    assert sorted(df.collect()) == [
        (line_id, *row) for line_id, row in enumerate(expected, start=1)
    ]
    assert df.filter("line = '300'").select("line_number").collect() == [(301,)]


def test_read_without_stable_ids_prunes_files_by_arrival_time(spark, tmp_path):
    (tmp_path / "new").write_text("a\nb\n")
    # Deliberately corrupted, so that reading it would fail.
    (tmp_path / "old.gz").write_bytes(b"not packed")
    os.utime(tmp_path / "old.gz", (0, 0))
    recent = (
        read_lines_without_stable_ids(spark, str(tmp_path), LOG_SCHEMA)
        .filter("arrived_at > TIMESTAMP '2000-01-01'")
        .collect()
    )
    assert (
        sorted(row.line for row in recent) == ["a", "b"]
        and recent[0].line_id != recent[1].line_id
    )


def test_unsplittable_file_is_repartitioned_only_if_large_enough(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "100% a log.gz").write_bytes(gzip.compress(b"same\n" * 5000))
    gzip_df = read_lines(spark, str(tmp_path))
    assert repartition_if_needed(gzip_df) is gzip_df
    monkeypatch.setattr(lines, "_MIN_BYTES_PER_TASK", 1)
    repartitioned_df = repartition_if_needed(gzip_df)
    assert repartitioned_df.rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert_same_rows(repartitioned_df.collect(), gzip_df.collect())
    assert repartition_if_needed(repartitioned_df) is repartitioned_df


def test_training_set_limits_partition_count_and_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    overpartitioned_df = spark.range(60 * cores, numPartitions=6 * cores).selectExpr(
        "id AS line_id", "'u\t1\t2' AS line"
    )
    for max_lines, expected_partitions in {10_000: 2 * cores, 20: 3 * cores}.items():
        monkeypatch.setattr(training, "_MAX_LINES_PER_TASK", max_lines)
        with training.training_set(
            overpartitioned_df, FeatureLayout(feature_count=1)
        ) as records:
            assert (records.rdd.getNumPartitions(), records.count()) == (
                expected_partitions,
                60 * cores,
            )


@pytest.mark.parametrize(
    ("write", "read", "more"),
    [
        (results.write_csv, results.read_csv, [None, "a\tb", "x" * 100_000]),
        (
            results.write_csv,
            partial(results.read_csv, line_breaks=True),
            [None, "a\tb", "two\nlines", "two\r\nlines", "x" * 100_000],
        ),
        (results.write_tsv, results.read_tsv, []),
    ],
    ids=["csv", "csv with line breaks", "tsv"],
)
def test_delimited_files_round_trip_exactly(spark, tmp_path, write, read, more):
    rows = [
        (text, number)
        for text in EDGE_CASE_TEXTS + more
        for number in EDGE_CASE_NUMBERS
    ]
    df = spark.createDataFrame(rows, "uid string, score double")
    write(df.limit(1), str(tmp_path / "out"))
    write(df, str(tmp_path / "out"))
    assert sorted(
        map(tuple, read(spark, str(tmp_path / "out"), df.schema).collect()), key=repr
    ) == sorted(rows, key=repr)


@pytest.mark.parametrize(
    "breaks", ["", "\n\r"], ids=["one line each", "with line breaks"]
)
def test_csv_round_trips_special_character_combinations(spark, tmp_path, breaks):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\0\\ a#' + breaks, repeat=length)
    ]
    df = spark.createDataFrame(pa.table({"first": texts, "last": texts}))
    results.write_csv(df, str(tmp_path / "out"))
    reloaded_df = results.read_csv(
        spark, str(tmp_path / "out"), df.schema, line_breaks=bool(breaks)
    )
    assert_same_rows(reloaded_df.collect(), zip(texts, texts))


def test_large_csv_file_is_read_into_multiple_partitions(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "'\"u,' || id AS uid", "id / 7 AS score"
    )
    results.write_csv(df, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        reloaded_df = results.read_csv(spark, str(tmp_path / "out"), df.schema)
        assert reloaded_df.rdd.getNumPartitions() > 5
        assert_same_rows(reloaded_df.collect(), df.collect())


def test_csv_distinguishes_null_from_empty_and_doubles_quotes(spark, tmp_path):
    df = spark.createDataFrame([(None, "", ' "a", b ')], "a string, b string, c string")
    results.write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert next(tmp_path.glob("out/*.csv")).read_text() == 'a,b,c\n,""," ""a"", b "\n'


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    results.write_csv(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        results.read_csv(
            spark, str(tmp_path / "out"), spark.range(1).toDF("score").schema
        ).collect()


def make_stub_session(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, None))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source = Path(tmp_path, "lines.tsv")
    source.write_text("a\nb\n")
    df = checkpoint_eagerly(read_lines(spark, str(source)).select("line"))
    source.write_text("")
    assert_same_rows(df.collect(), [("a",), ("b",)])


def test_cached_unpersists_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(KeyError), cached(df):
        raise KeyError
    assert not df.is_cached
