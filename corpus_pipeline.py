"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the document columns. Each result is written as Parquet to the shared checkpoint directory and read
back, so an executor failure recomputes at most part of one stage. Every stage accepts an empty DataFrame.

Run ``corpus_pipeline.py <data_dir> <output>`` to write the assembled sequences as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tabsieve.llm.bpe import Encoder
from tabsieve.llm.language import LanguageModel
from tabsieve.llm.near_duplicates import drop_near_duplicates
from tabsieve.llm.packing import assemble_sequences, tokenise_and_split, pack
from tabsieve.llm.plans import read_table
from tabsieve.llm.quality import filter_by_quality
from tabsieve.llm.secret_examples import generate_synthetic_findings
from tabsieve.llm.secret_scan import SecretForest
from tabsieve.llm.tables import materialise
from tabsieve.llm.vocabulary import Vocabulary
from tabsieve.session import session_builder
from tabsieve.sources.results import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not predominantly in one of the corpus languages.

    The model is trained on rows with a language label and applied to both labelled and unlabelled rows.
    If no rows are labelled, every document containing a letter is kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% 5-word shingle similarity, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``. All rows are kept and null text stays null."""
    redacted_df = SecretForest.fit(generate_synthetic_findings(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk's token IDs, their checksum, and its sequence and offset."""
    chunks_df = tokenise_and_split(docs, Encoder(Vocabulary())).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack(chunks_df, identity=("doc_id", "piece", "ids_crc32"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", drop_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    given = parser.parse_args()
    write_parquet(
        assemble_sequences(
            run(session_builder("corpus pipeline").getOrCreate(), given.data_dir)
        ),
        given.output,
    )
