"""Console output: progress messages, DataFrame previews and reports."""

from datetime import datetime

from pyspark.sql import DataFrame

# Format specs for threshold report columns. Unlisted columns are integer counts.
_REPORT_FORMATS = {"threshold": ".1f", "precision": ".4f", "recall": ".4f"}


def log_progress(message: str) -> None:
    """Print a timestamped message so that step durations can be read from the log."""
    print(f"{datetime.now():%Y-%m-%d %H:%M:%S} {message}", flush=True)


def preview(df: DataFrame, num_rows: int, title: str) -> None:
    """Show up to ``num_rows`` arbitrary rows, logging a timestamp before and after."""
    log_progress(f"{title}:")
    df.show(num_rows)
    log_progress(f"{title} shown")


def print_report(report: DataFrame) -> None:
    """Print one model's ten-row threshold report as TSV with a header."""
    print(*report.columns, sep="\t")
    for row in sorted(report.collect(), key=lambda row: row.threshold):
        print(
            *(
                format_number(row[name], _REPORT_FORMATS.get(name, "d"))
                for name in report.columns
            ),
            sep="\t",
        )


def format_number(value: float | None, format_spec: str) -> str:
    """Format a number, returning 'null' for None."""
    return "null" if value is None else format(value, format_spec)
