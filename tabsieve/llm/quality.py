"""Filter out documents whose text statistics are outliers for their language and source, using only Spark SQL.

Two fixed rules are applied first. Documents that pass are represented by seven features, transformed to be
roughly symmetric, and compared with the robust centre and covariance of their cohort. Low-quality documents
cannot skew that estimate unless they make up more than 40% of the cohort.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    when,
    xxhash64,
)

from tabsieve.llm.covariance import (
    SUPPORT_FRACTION,
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tabsieve.llm.expressions import let, matched_length
from tabsieve.llm.tables import broadcast_if_small, look_up, materialise

# Feature expressions and their minimum spreads. A deviation of that size is never treated as unusual.
_FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_digits / word_chars)": 0.12,
    "sqrt(n_punctuation / word_chars)": 0.06,
    "n_dup_lines / n_lines": 0.14,
    "n_repeat_words / n_words": 0.16,
}

# Sort the trigrams along with their positions so that duplicates are adjacent.
_TRIGRAMS_SQL = "transform(slice(words, 3, size(words)), (word, i) -> concat_ws(' ', words[i], words[i + 1], word))"
_SORTED_TRIGRAMS_SQL = "sort_array(transform(windows, (phrase, place) -> named_struct('phrase', phrase, 'place', place)))"
_REPEATED_TRIGRAMS_SQL = "filter(sorted, (one, i) -> one.phrase IN (get(sorted, i - 1).phrase, get(sorted, i + 1).phrase))"
_COVERED_WORD_COUNT_SQL = f"size(array_distinct(flatten(transform({_REPEATED_TRIGRAMS_SQL}, one -> sequence(one.place, one.place + 2)))))"
_REPEATED_WORD_COUNT_SQL = let(
    "windows",
    _TRIGRAMS_SQL,
    f"if(size(array_distinct(windows)) = size(windows), 0, {let('sorted', _SORTED_TRIGRAMS_SQL, _COVERED_WORD_COUNT_SQL)})",
)

_COUNT_EXPRESSIONS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": matched_length("rarer", "[#*$%&|<>]+"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEATED_WORD_COUNT_SQL,
    "n_lines": "size(lines)",
    "n_capitals": matched_length("rarer", r"\p{Lu}+"),
    "n_digits": matched_length("rarer", r"\p{N}+"),
    "n_punctuation": matched_length("rarer", r"[^\p{L}\p{N}]+"),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated trigrams. It is an outlier beyond the distance that covers ``inlier_share`` of a normal
    distribution. Its cohort is the documents with the same language and source that pass the base rules. A cohort
    smaller than ``min_peers`` falls back to the same language, and then to all passing documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    inlier_share: float = 0.999
    min_peers: int = 35
    support: float = SUPPORT_FRACTION

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.inlier_share < 1:
            raise ValueError(
                "At least one word must be asked for, and the inlier share lies between 0 and 1."
            )


DEFAULT_QUALITY_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return ``doc_id``, full-text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or blank text has zero counts, fails the
    base rules and gets a null distance. A null ``lang`` or ``source`` is treated as a regular value, a null
    ``doc_id`` is passed through, and duplicate rows are all counted. A document exactly at the threshold is kept.
    No other columns are read, and empty input produces no rows.
    """
    return _apply_quality_rules(docs, rules).drop("fingerprint")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, unchanged. Rows sharing an ID are evaluated separately."""
    rejected_df = materialise(
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "fingerprint"),
        "rejected",
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected_df["doc_id"]) & (
        _fingerprint(docs) == rejected_df["fingerprint"]
    )
    return docs.join(broadcast_if_small(rejected_df), join_condition, "anti")


def _fingerprint(docs: DataFrame) -> Column:
    """Hash all columns that a document's quality result depends on."""
    return xxhash64(docs["text"], _cohort_key(docs, "lang", "source"))


def _cohort_key(docs: DataFrame, *columns: str) -> Column:
    """Hash the columns with null flags, as xxhash64 skips nulls and would confuse null ``lang`` and ``source``."""
    return xxhash64(
        lit(len(columns)),
        *(part for name in columns for part in (docs[name].isNull(), docs[name])),
    )


def _compute_text_stats(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute all text statistics in a single pass. ``cohorts`` lists candidate cohort keys, most specific first."""
    text = coalesce(col("text").cast("string"), lit(""))
    tokenised_df = docs.select(
        "doc_id",
        _fingerprint(docs).alias("fingerprint"),
        array(
            _cohort_key(docs, "lang", "source"),
            _cohort_key(docs, "lang"),
            _cohort_key(docs),
        ).alias("cohorts"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Removing lowercase letters and whitespace leaves a short string that is cheap to scan repeatedly.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("rarer"),
    )
    stats_df = tokenised_df.selectExpr(
        "doc_id",
        "fingerprint",
        "cohorts",
        *(f"bigint({expr}) AS {name}" for name, expr in _COUNT_EXPRESSIONS.items()),
    )
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return stats_df.withColumn("base_failed", F.expr(base_failed_sql))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats_df = materialise(_compute_text_stats(docs, rules), "text-statistics")
    features_df = stats_df.filter("NOT base_failed").withColumn(
        "point", F.expr(f"array({', '.join(_FEATURE_MIN_SPREADS)})")
    )
    exploded_df = features_df.select(explode("cohorts").alias("cohort"), "point")
    cohort_sizes_df = materialise(exploded_df.groupBy("cohort").count(), "cohorts")

    # On each pass, documents in an undersized cohort fall back to the next broader one.
    assigned_df = features_df.withColumn("cohort", col("cohorts")[0])
    for level in (1, 2):
        cohort = when(col("count") >= rules.min_peers, col("cohort")).otherwise(
            col("cohorts")[level]
        )
        assigned_df = (
            look_up(assigned_df, cohort_sizes_df, "cohort", "count")
            .withColumn("cohort", cohort)
            .drop("count")
        )
    assigned_df = materialise(assigned_df, "assigned")
    used_cohorts_df = materialise(
        cohort_sizes_df.join(assigned_df.select("cohort").distinct(), "cohort"),
        "cohorts",
    )

    points_df = materialise(
        look_up(exploded_df, used_cohorts_df, "cohort", "count").drop("count"), "points"
    )
    estimates_df = fit_robust_covariance(
        points_df, list(_FEATURE_MIN_SPREADS.values()), rules.support
    )
    distance = sqrt(squared_mahalanobis_distance(len(_FEATURE_MIN_SPREADS))).alias(
        "distance"
    )
    scored_df = look_up(assigned_df, estimates_df, "cohort", "members").select(
        *stats_df.columns, distance
    )
    max_distance = (
        chi_squared_quantile(rules.inlier_share, len(_FEATURE_MIN_SPREADS)) ** 0.5
    )
    result_df = scored_df.unionByName(
        stats_df.filter("base_failed"), allowMissingColumns=True
    ).drop("cohorts")
    return result_df.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )
