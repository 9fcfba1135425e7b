"""Predefined plans that each apply one operator to a full table in a data folder and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tabsieve.llm.bpe import Encoder, compile_encoder, decode, encode
from tabsieve.llm.deobfuscation import Deobfuscator
from tabsieve.llm.language import LanguageModel
from tabsieve.llm.license_rules import BASE_PHRASES, RULES
from tabsieve.llm.licenses import scan_licenses
from tabsieve.llm.near_duplicates import Likeness, group_near_duplicates
from tabsieve.llm.neighbours import VectorIndex
from tabsieve.llm.packing import tokenise_and_split, pack
from tabsieve.llm.quality import evaluate_quality
from tabsieve.llm.secret_examples import generate_synthetic_findings
from tabsieve.llm.secret_scan import THRESHOLD, SecretForest
from tabsieve.llm.toxicity import ToxicityModel, get_labelled_examples
from tabsieve.llm.vocabulary import Vocabulary
from tabsieve.llm.wrappers import extract_main_text
from tabsieve.sources.tables import DataFolder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(DataFolder(spark, data_dir).path(table))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum of its token IDs."""
    chunks_df = tokenise_and_split(
        read_table(spark, data_dir, "documents"), Encoder(Vocabulary())
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(checksummed_df, identity=("doc_id", "piece", "ids_crc32"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = Vocabulary()
    return decode(
        encode(docs, compile_encoder(docs, vocabulary)).drop("text"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three base phrases, licence labels and highest confidence."""
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.filter("detections", lambda match: match["rule"].isin(base_rule_ids)).alias(
            "base"
        ),
        F.filter(
            "detections",
            lambda match: match["rule"].isin(base_rule_ids) | ~match["suppressed"],
        ).alias("reported"),
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("reported.label")), ",").alias("labels"),
        coalesce(array_max("reported.confidence"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    train_df = get_labelled_examples(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = ToxicityModel.fit(train_df, Deobfuscator.fit(docs)).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Likeness(shingle_words=2)
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
    FROM worded
), holders AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM holders one JOIN holders other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count and the positions of detected secrets, omitting their values."""
    scanned_df = SecretForest.fit(generate_synthetic_findings(spark)).scan(
        read_table(spark, data_dir, "documents")
    )
    secrets_sql = f"""transform(
        filter(findings, found -> found.score >= {THRESHOLD}),
        found -> named_struct('start', found.start, 'length', bigint(length(found.candidate)), 'score', found.score))"""
    return scanned_df.selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        f"bigint(size({secrets_sql})) AS n_secrets",
        "coalesce(array_max(findings.score), 0D) AS score",
        f"{secrets_sql} AS secrets",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, ``kept`` flag and Mahalanobis distance from its cohort."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A row with a null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


PLANS = {
    plan.__name__: plan
    for plan in (
        page_texts,
        quality_verdicts,
        language_predictions,
        duplicate_groups,
        license_labels,
        toxicity_scores,
        secret_findings,
        token_digests,
        packed_pieces,
        nearest_vectors,
    )
}
