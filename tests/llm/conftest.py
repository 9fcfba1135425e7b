import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tabsieve.llm import tables
from tabsieve.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tabsieve.session import settings


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Count the records shuffled to build each materialised table, keyed by (table name prefix, column name)."""
    counts = Counter()
    write_parquet = tables.write_parquet

    def count_shuffle_records(node, table_prefix):
        if node.nodeName() == "Exchange":
            for col_name in node.schema().fieldNames():
                counts[table_prefix, col_name] += (
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        for i in range(node.children().size()):
            count_shuffle_records(node.children().apply(i), table_prefix)

    def count_and_write(df, path):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        count_shuffle_records(
            execution.executedPlan(), os.path.basename(path).rpartition("-")[0]
        )
        return write_parquet(df, path)

    monkeypatch.setattr(tables, "write_parquet", count_and_write)
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    ):
        yield counts
