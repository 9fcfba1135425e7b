"""End-to-end tests for the batch jobs, run through the CLI on real text files."""

import csv
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tabsieve.cli import main
from tabsieve.plans import enrichment, inputs
from tabsieve.plans.catalog import PLANS
from tabsieve.sources.lines import TEXT_ORIGIN_COLUMNS
from tests import by_hand, odd_rows
from tests.helpers import (
    make_action_line,
    assert_matches_sql,
    assert_one_shared_parse,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
    write_text,
)

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
REPORT_HEADER = "threshold\ttp\tfn\tfp\ttn\tprecision\trecall"
REPORT_LINE_PATTERN = r"^0\.\d(?:\t\d+){4}(?:\t(?:[01]\.\d{4}|null)){2}"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def text(odd_dir, tmp_path):
    return lambda table: write_text(odd_dir, table, tmp_path)


@pytest.fixture
def output(tmp_path):
    """Yield an output directory with partial output from an interrupted run and an unrelated file to preserve."""
    output_dir = tmp_path / "output"
    for subdir in ("parquet", "scores", "model", "report", "rejected"):
        (output_dir / subdir / "_temporary").mkdir(parents=True)
        (output_dir / subdir / "part-99999").write_text("left over")
    (output_dir / "notes.txt").write_text("keep me")
    yield output_dir
    assert (output_dir / "notes.txt").read_text() == "keep me"


def read_csv_output(csv_dir):
    """Read the CSV part files without Spark and return their shared header and all data rows."""
    headers, rows = set(), []
    for part_file in csv_dir.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *data = csv.reader(file)
        headers.add(tuple(header))
        rows += data
    (header,) = headers
    return list(header), rows


def test_enrich(spark, run, text, odd_dir, output):
    stdout = run(
        "enrich",
        text("action_log"),
        f"{odd_dir}/schools.parquet",
        text("job_postings"),
        output,
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/parquet"),
        enrichment.ENRICHED_ACTIONS_SQL,
        odd_dir,
    )

    columns, expected = run_sql(enrichment.ENRICHED_ACTIONS_SQL, odd_dir)
    header, rows = read_csv_output(output / "csv")
    assert header == columns
    assert_same_rows(rows, [[value or "" for value in row] for row in expected])

    _, expected_rejects = run_sql(inputs.ENRICHMENT_REJECTS_SQL, odd_dir)
    actual_rejects = (
        spark.read.parquet(f"{output}/rejected")
        .drop("line_id", *TEXT_ORIGIN_COLUMNS)
        .collect()
    )
    assert_same_rows(
        actual_rejects, [(source, *rest) for source, _, *rest in expected_rejects]
    )
    assert f" {len(expected_rejects)} lines were set aside" in stdout
    assert re.findall(rf"^{TIMESTAMP_PATTERN} (.+):$", stdout, re.M) == [
        "Actions",
        "Postings",
        "Schools",
        "Enriched actions",
    ]
    assert re.findall(r"showing top (\d+)", stdout) == ["5", "5", "5", "20"]


@pytest.mark.parametrize(
    ("form", "as_text"), [("dataframe", False), ("dataframe", True), ("sql", True)]
)
def test_enrich_parses_the_log_once(
    run, text, odd_dir, output, no_broadcasts, stored_plans, form, as_text
):
    log_path = text("action_log") if as_text else f"{odd_dir}/action_log.parquet"
    run(
        "enrich",
        log_path,
        f"{odd_dir}/schools.parquet",
        f"{odd_dir}/job_postings.parquet",
        output,
        form,
    )
    assert_one_shared_parse(stored_plans)


def test_enrich_keeps_or_rejects_each_null_and_duplicate_line(
    spark, run, tmp_path, output
):
    data_dir = write_tables(tmp_path, action_log=odd_rows.LOG_WITH_NULLS)
    run(
        "enrich",
        *(
            f"{data_dir}/{name}.parquet"
            for name in ("action_log", "schools", "job_postings")
        ),
        output,
    )
    enriched_df, rejected_df = (
        spark.read.parquet(f"{output}/{subdir}") for subdir in ("parquet", "rejected")
    )
    assert (
        enriched_df.collect() == [(None, None, None, "0", "1", "100", "10", "view")] * 3
    )
    assert_same_rows(
        rejected_df.select("line_id", "reason", "line").collect(),
        odd_rows.LOG_WITH_NULLS_REJECTS,
    )


def test_enrich_with_sql_writes_no_csv_and_removes_stale_csv(
    spark, run, text, odd_dir, output
):
    paths = (
        text("action_log"),
        f"{odd_dir}/schools.parquet",
        text("job_postings"),
        output,
    )
    run("enrich", *paths, "sql")
    assert not (output / "csv").exists()
    run("enrich", *paths)
    run("enrich", *paths, "sql")
    assert not list(output.glob("csv/*"))
    assert_matches_sql(
        spark.read.parquet(f"{output}/parquet"),
        enrichment.ENRICHED_ACTIONS_SQL,
        odd_dir,
    )


def test_rejected_text_lines_include_source_file_and_line_number(
    spark, run, text, odd_dir, output
):
    run(
        "quarantine-enrich",
        text("action_log"),
        f"{odd_dir}/job_postings.parquet",
        output,
    )
    lines = [row["line"] for row in read_table_rows(odd_dir, "action_log")]
    rejected = spark.read.parquet(f"{output}/rejected_by_enrichment").collect()
    assert {(row.source, row.file) for row in rejected} == {
        ("action_log", f"file:{text('action_log')}"),
        ("job_postings", None),
    }
    assert all(row.line == lines[row.line_number - 1] for row in rejected if row.file)


def test_enrich_with_sql_registers_views_of_full_parsed_inputs(
    spark, run, text, odd_dir, output, no_broadcasts
):
    run(
        "enrich",
        text("action_log"),
        f"{odd_dir}/schools.parquet",
        text("job_postings"),
        output,
        "sql",
    )
    for view, statement in {
        "actions": inputs.VALID_ACTIONS_SQL,
        "postings": inputs.VALID_POSTINGS_SQL,
    }.items():
        assert_matches_sql(
            spark.table(f"parsed_{view}"),
            f"SELECT * EXCLUDE (line_id) FROM ({statement})",
            odd_dir,
        )
    assert_matches_sql(spark.table("parsed_schools"), "FROM schools", odd_dir)


def test_ad_hoc_sql_over_views_reproduces_enriched_rows(
    spark, run, text, odd_dir, output
):
    paths = (
        text("action_log"),
        f"{odd_dir}/schools.parquet",
        text("job_postings"),
        output,
    )
    statement = """
        SELECT regionId, region_code, city_code, bg, UserID, s_JobId, s_SchoolId, action
        FROM parsed_actions LEFT JOIN parsed_postings ON s_JobId = JobId LEFT JOIN parsed_schools ON s_SchoolId = id
        WHERE bg RLIKE '^ *[+-]?0+ *$'
    """
    run("sql", *paths, statement)
    with pytest.raises(AnalysisException):
        run("sql", *paths, "SELECT no_such_column FROM parsed_actions")
    assert_matches_sql(
        spark.read.parquet(f"{output}/result"), enrichment.ENRICHED_ACTIONS_SQL, odd_dir
    )


@pytest.mark.parametrize("form", ["dataframe", "sql"])
def test_integer_school_ids_join_by_numeric_value(
    spark, run, text, tmp_path, output, form
):
    schools = {
        "id": [1, 1, None],
        "user_id": [7, 7, 7],
        "city_code": [20, 21, 22],
        "region_code": [2, 2, 2],
    }
    pq.write_table(pa.table(schools), tmp_path / "schools")
    (tmp_path / "log").write_text(
        "\n".join(
            make_action_line(school=school) for school in ("01", " +1 ", "2", "1" * 20)
        )
    )
    run(
        "enrich",
        tmp_path / "log",
        tmp_path / "schools",
        text("job_postings"),
        output,
        form,
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/parquet")
        .select("s_SchoolId", "city_code")
        .collect(),
        [
            ("01", 20),
            ("01", 21),
            (" +1 ", 20),
            (" +1 ", 21),
            ("2", None),
            ("1" * 20, None),
        ],
    )


@pytest.mark.parametrize(
    ("command", "tables", "folder", "statement"),
    [
        ("ingest-actions", ["action_log"], "actions", inputs.VALID_ACTIONS_SQL),
        ("ingest-postings", ["job_postings"], "postings", inputs.VALID_POSTINGS_SQL),
        (
            "ingest-features",
            ["train_lines", "test_lines"],
            "features",
            inputs.FEATURE_RECORDS_SQL,
        ),
        (
            "quarantine-features",
            ["train_lines", "test_lines"],
            "rejected_by_models",
            inputs.MODEL_REJECTS_SQL,
        ),
        (
            "quarantine-enrich",
            ["action_log", "job_postings"],
            "rejected_by_enrichment",
            inputs.ENRICHMENT_REJECTS_SQL,
        ),
    ],
    ids=range(5),
)
def test_ingestion_overwrites_output_table(
    spark, run, text, odd_dir, output, command, tables, folder, statement
):
    run(command, *map(text, tables), output)
    run(command, *(f"{odd_dir}/{table}.parquet" for table in tables), output)
    assert_matches_sql(spark.read.parquet(f"{output}/{folder}"), statement, odd_dir)


@pytest.mark.parametrize(
    ("command", "options", "outputs", "previews", "mentions"),
    [
        ("logistic-plain", [], ["score"], [], []),
        (
            "logistic-ridge",
            [],
            ["prediction", "probability"],
            ["20", "3", "3"],
            ["regParam", "current: 0.01"],
        ),
        (
            "boosted-trees",
            ["--trees", 3],
            ["prediction"],
            ["3", "3"],
            ["on the fitted", "on the held-out"],
        ),
    ],
)
def test_model_jobs(
    spark,
    run,
    text,
    odd_dir,
    tmp_path,
    output,
    command,
    options,
    outputs,
    previews,
    mentions,
):
    is_plain = command == "logistic-plain"
    stdout = run(command, text("train_lines"), text("test_lines"), output, *options)
    report = re.findall(REPORT_LINE_PATTERN, stdout, re.M)
    assert REPORT_HEADER in stdout and [line[:3] for line in report] == [
        f"0.{k}" for k in range(10)
    ]
    assert re.findall(r"showing top (\d+)", stdout) == previews
    assert all(mention in stdout for mention in mentions)
    assert [path.parent.name for path in output.glob("*/part-99999")] == ["parquet"]

    if is_plain:
        contents = (
            part_file.read_text(encoding="utf-8")
            for part_file in output.glob("scores/part-*")
        )
        rows = [
            line.split("\t")
            for content in contents
            for line in content.split("\n")[:-1]
        ]
    else:
        header, rows = read_csv_output(output / "scores")
        assert header == ["uid", "label", *outputs]
    test = by_hand.load_records(odd_dir, "test_lines", exact_width=is_plain)
    assert sorted((row[0], float(row[1])) for row in rows) == sorted(
        zip(test.uids, test.labels)
    )

    _, all_rejects = run_sql(inputs.MODEL_REJECTS_SQL, odd_dir)
    expected_rejects = [
        (job, source, *rest)
        for job, source, _, *rest in all_rejects
        if job == command.replace("-", "_")
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected")
        .drop("line_id", *TEXT_ORIGIN_COLUMNS)
        .collect(),
        expected_rejects,
    )

    run("score", output / "model", text("test_lines"), tmp_path / "later")
    header, rescored = read_csv_output(tmp_path / "later" / "scores")
    assert header == ["uid", "label", *outputs] and sorted(rescored) == sorted(rows)

    file_options = ["tsv", "--label-rule", "truncated"] if is_plain else ["csv"]
    assert (
        re.findall(
            REPORT_LINE_PATTERN, run("sweep", output / "scores", *file_options), re.M
        )
        == report
    )


@pytest.mark.parametrize(
    ("command", "options", "outputs", "score_column"),
    [
        (
            "logistic-three-class",
            ["--penalty", 0.1],
            ["p0", "p1", "p2", "prediction"],
            "p1",
        ),
        (
            "boosted-classifier",
            ["--trees", 3],
            ["probability", "prediction"],
            "probability",
        ),
    ],
)
def test_variant_model_jobs(
    run, text, tmp_path, output, command, options, outputs, score_column
):
    report = re.findall(
        REPORT_LINE_PATTERN,
        run(command, text("train_lines"), text("test_lines"), output, *options),
        re.M,
    )
    header, rows = read_csv_output(output / "scores")
    assert header == ["uid", "label", *outputs] and len(report) == 10

    run("score", output / "model", text("test_lines"), tmp_path / "later")
    assert sorted(read_csv_output(tmp_path / "later" / "scores")[1]) == sorted(rows)
    for column_options in ([], ["--outputs", *outputs, "--score-column", score_column]):
        assert (
            re.findall(
                REPORT_LINE_PATTERN,
                run("sweep", output / "scores", "csv", *column_options),
                re.M,
            )
            == report
        )


def test_scoring_uses_feature_count_from_saved_model(run, tmp_path, output):
    input_path = tmp_path / "lines"
    input_path.write_text(
        "a\t1\t2\t1\nb\t0\t1\t2\nc\t0\t2\t1\nd\t1\t3\t3\nshort\t1\t2\nlong\t1\t2\t3\t4\n"
    )
    run("logistic-plain", input_path, input_path, output, "--feature-count", 2)
    run("score", output / "model", input_path, tmp_path / "later")
    assert sorted(
        row[0] for row in read_csv_output(tmp_path / "later" / "scores")[1]
    ) == list("abcd")


def test_any_plan_can_be_run_by_name(spark, run, odd_dir, output):
    assert (
        PLANS["region_flows"] is enrichment.region_flows
        and "scratch_folder" not in PLANS
    )
    run("run", "label_counts", odd_dir, output)
    assert_matches_sql(
        spark.read.parquet(f"{output}/label_counts"), inputs.CLASS_COUNTS_SQL, odd_dir
    )
