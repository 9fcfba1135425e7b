from datetime import date, timedelta

import pytest

from tabsieve.jobs import backfill
from tabsieve.plans.enrichment import ENRICHED_BY_DAY_SQL
from tabsieve.sources.tables import DataFolder
from tests import odd_rows
from tests.helpers import (
    make_action_line,
    with_arrival_times,
    assert_matches_sql,
    numbered,
    make_posting_line,
    write_tables,
)

DAYS = [date(2024, 3, day) for day in range(1, 5)]


def make_twice_daily_log(groups="00000000"):
    lines = [
        make_action_line(user=str(user), bg=group) for user, group in enumerate(groups)
    ]
    return with_arrival_times(lines, gap=timedelta(hours=12))


class BackfillHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = folder / "enriched"
        self.change_inputs()

    def change_inputs(self, **overrides):
        write_tables(
            self.folder,
            **{**odd_rows.TABLES, "action_log": make_twice_daily_log(), **overrides},
        )

    def load(self, **options):
        paths = DataFolder(self.spark, str(self.folder)).paths(
            "action_log", "schools", "job_postings"
        )
        return backfill.load_days(self.spark, *paths, str(self.output), **options)

    def files(self):
        return {day: set(self.output.glob(f"arrival_day={day}/part-*")) for day in DAYS}

    def assert_up_to_date(self):
        assert_matches_sql(
            backfill.read_daily_partitions(self.spark, str(self.output)),
            ENRICHED_BY_DAY_SQL,
            self.folder,
        )


@pytest.fixture
def table(spark, tmp_path):
    return BackfillHarness(spark, tmp_path)


def test_backfill_is_idempotent_and_order_independent(table):
    assert table.load(first_day=DAYS[2]) == DAYS[2:]
    assert table.load(last_day=DAYS[2], days_per_step=2) == DAYS[:3]
    table.assert_up_to_date()


def test_reloading_day_overwrites_only_its_partition(table):
    table.load()
    files_before = table.files()
    table.load(first_day=DAYS[1], last_day=DAYS[1])
    assert [
        day for day, files in table.files().items() if not files & files_before[day]
    ] == [DAYS[1]]
    table.assert_up_to_date()


def test_reload_clears_partitions_with_no_remaining_rows(table):
    table.load()
    table.change_inputs(action_log=make_twice_daily_log("001100"))
    assert table.load() == DAYS
    table.assert_up_to_date()


@pytest.mark.parametrize("loaded_before", [False, True], ids=["first load", "redo"])
def test_interrupted_backfill_resumes_from_first_incomplete_day(
    table, monkeypatch, loaded_before
):
    if loaded_before:
        table.load()
        table.change_inputs(job_postings=numbered([make_posting_line("100", "236")]))
    original_leave_marker = backfill.leave_marker

    def fail_after_first_two_days(spark, path):
        if path.endswith(tuple(f"{day}/_LOADED" for day in DAYS[2:])):
            raise InterruptedError
        original_leave_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "leave_marker", fail_after_first_two_days)
        table.load(days_per_step=1)
    assert table.load(resume=True) == DAYS[2:]
    assert table.load(resume=True) == []
    table.assert_up_to_date()
