"""Toxicity scoring of deobfuscated text.

A term is a deobfuscated word or its stem. The probability that a term is toxic is estimated from its document
frequencies in toxic and clean examples, and a text's evidence is the sum of these probabilities. A logistic
regression maps evidence and length to a score. It is trained on leave-one-out evidence, which excludes each
example from its own counts, so that it generalises to unseen text. Exact and near duplicates are removed before
counting; otherwise, harmless words in a frequently duplicated text would be learned as toxic.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    md5,
    unhex,
    when,
    xxhash64,
)

from tabsieve.functions.chance import stable_random
from tabsieve.functions.scores import sigmoid
from tabsieve.llm.deobfuscation import Deobfuscator
from tabsieve.llm.near_duplicates import Likeness, group_near_duplicates
from tabsieve.llm.ragged import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    dictionary_encode_words,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tabsieve.llm.tables import (
    broadcast_if_small,
    deduplicate_rows,
    look_up,
    materialise,
)
from tabsieve.llm.tasks import map_chunks_to_column, map_chunks_to_rows, sanitise_text
from tabsieve.operators.frames import bounded_sample

MAX_EXAMPLES = 100_000
MAX_TERMS = 100_000

_STEM_LENGTH = 5

# Size of the single-hash Bloom filter (4 MiB) that tasks use to drop most non-lexicon terms before the shuffle.
_FILTER_BITS = 2**25

# Clean examples per toxic example in the first counting pass; enough to prune most terms common to both classes.
_EARLY_CLEAN_PER_TOXIC = 2

# Priors: the fraction of terms that are toxic, and the fraction of documents with such a term that are toxic.
_TOXIC_TERM_PRIOR = 0.001
_TOXIC_TERM_PRECISION = 0.9

# Smoothing constants added before taking the logarithm, to dampen differences near zero.
_EVIDENCE_FLOOR = 0.2
_LENGTH_FLOOR = 50

_PENALTY = 0.1
_NEWTON_STEPS = 30

# Examples are near duplicates if they share 80% of their bigrams, which tolerate edits better than longer shingles.
_DEDUP_CONFIG = Likeness(shingle_words=2)

# A toxic example is a partial duplicate if at least this many of its lexicon terms, and at least half of them,
# come from a single other example.
_MIN_DUPLICATE_TERMS = 15


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of a deobfuscator, a lexicon of term probabilities and logistic weights.

    The weights are for the intercept, log evidence and log length. Terms ending in ``-`` are stems. A lexicon
    that is too large to send to the tasks is stored as a materialised DataFrame.
    """

    deobfuscator: Deobfuscator
    lexicon: dict[str, float] | DataFrame
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        deobfuscator: Deobfuscator,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Train on rows with ``text`` and a boolean ``toxic`` label, skipping null labels.

        Terms are counted over all examples, deduplicated per label, and the lexicon contains every toxic-leaning
        term. A lexicon of up to ``max_terms`` terms is sent to the tasks; a larger one is joined and gives the same
        scores. Only the three logistic weights are fitted on a sample, of at most ``max_examples`` rows selected by
        hash. Without toxic examples, the lexicon is empty and no text is classified as toxic.
        """
        deduplicated_df, term_counts = _drop_partial_duplicates(
            _deduplicate_examples(examples), deobfuscator
        )
        total_count, toxic_count = deduplicated_df.agg(
            count("*"), count_if("toxic")
        ).first()
        lexicon = materialise(
            _build_lexicon(
                term_counts, base_rate=(toxic_count + 1) / (total_count + 2)
            ),
            "terms",
        )

        sample_ids = materialise(
            bounded_sample(
                deduplicated_df.select("identity"),
                col("identity"),
                max_examples,
                total_count,
            ),
            "sample",
        )
        sample_df = deduplicated_df.join(
            broadcast_if_small(sample_ids), "identity", "semi"
        )
        leave_one_out_probability = expr(
            "if(toxic, chance_without_toxic, chance_without_clean)"
        )
        evidence_table = (
            _compute_evidence_by_join(
                sample_df, deobfuscator, lexicon, leave_one_out_probability
            )
            .toArrow()
            .sort_by("identity")
        )
        features = _features(
            evidence_table["evidence"].to_numpy(), evidence_table["words"].to_numpy()
        )
        if lexicon.count() <= max_terms:
            lexicon = dict(sorted(lexicon.select("term", "chance").collect()))
        return cls(
            deobfuscator,
            lexicon,
            _fit_logistic_weights(features, evidence_table["toxic"].to_numpy()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` is toxic. No other column affects it.

        Null or empty text is scored with zero evidence. Each term counts once per text. Identical texts get
        identical scores, and empty input gives empty output.
        """
        if isinstance(self.lexicon, DataFrame):
            return self._score_by_join(docs)
        deobfuscator = self.deobfuscator
        weights = self.weights
        terms = pa.array(list(self.lexicon), pa.string())
        probabilities = np.array(list(self.lexicon.values()))

        def log_odds(texts: pa.StringArray) -> pa.Array:
            term_ids, word_counts = _match_listed_terms(
                deobfuscator.restored_pieces(texts), terms
            ).flatten()
            evidence = np.bincount(
                offsets_to_row_indices(list_offsets(term_ids)),
                probabilities[term_ids.flatten().to_numpy()],
                len(texts),
            )
            return pa.array(
                (_features(evidence, word_counts.to_numpy()) * weights).sum(axis=1)
            )

        return docs.withColumn(
            "score",
            sigmoid(map_chunks_to_column(log_odds, "double", sanitise_text("text"))),
        )

    def _score_by_join(self, docs: DataFrame) -> DataFrame:
        weights = self.weights
        text_hash = unhex(md5(sanitise_text("text"))).alias("identity")

        def log_odds(evidence: pa.Array, words: pa.Array) -> pa.Array:
            return pa.array(
                (_features(evidence.to_numpy(), words.to_numpy()) * weights).sum(axis=1)
            )

        texts = docs.select(text_hash, sanitise_text("text").alias("text"))
        evidence_df = _compute_evidence_by_join(
            texts, self.deobfuscator, self.lexicon, col("chance")
        )
        score = sigmoid(
            map_chunks_to_column(log_odds, "double", col("evidence"), col("words"))
        )
        scores = materialise(
            evidence_df.select("identity", "copies", score.alias("score")), "scores"
        )
        # Positional aliases avoid name collisions in the join while still allowing column pruning.
        aliases = [f"_{index}" for index in range(len(docs.columns))]
        joined_df = look_up(
            docs.select(text_hash, "*").toDF("identity", *aliases),
            scores,
            "identity",
            "copies",
        )
        output_cols = {
            name: col(alias) for name, alias in zip(docs.columns, aliases)
        } | {"score": col("score")}
        return joined_df.select(
            *(column.alias(name) for name, column in output_cols.items())
        )


def get_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each document's ``text`` to its ``toxic`` label of 0 or 1. Conflicting labels resolve to toxic."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(materialise(valid_labels, "labels")), "doc_id"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return ``identity``, ``text`` and ``toxic`` for one example per label in each group of duplicates.

    A clean text and its near duplicate with an added insult are therefore both kept. The joins use the IDs to
    drop rather than the IDs to keep, so that texts without duplicates can avoid a shuffle.
    """
    labelled_df = examples.filter(isnotnull("toxic")).select(
        sanitise_text("text").alias("text"), "toxic"
    )
    labelled_df = materialise(
        labelled_df.withColumn("identity", xxhash64("text", "toxic")), "examples"
    )
    distinct_df = deduplicate_rows(labelled_df, "identity")
    groups = group_near_duplicates(
        distinct_df.selectExpr("identity AS doc_id", "text"), _DEDUP_CONFIG
    )
    member_ids = groups.filter("NOT kept").selectExpr(
        "explode(array(doc_id, component_id)) AS identity", "component_id"
    )
    members = materialise(
        member_ids.distinct().join(distinct_df.drop("text"), "identity"), "members"
    )
    representatives = members.groupBy("component_id", "toxic").agg(
        F.min("identity").alias("identity")
    )
    duplicate_ids = materialise(
        members.select("identity").join(representatives, "identity", "anti"), "copies"
    )
    return distinct_df.join(broadcast_if_small(duplicate_ids), "identity", "anti")


def _drop_partial_duplicates(
    examples: DataFrame, deobfuscator: Deobfuscator
) -> tuple[DataFrame, DataFrame]:
    """Drop toxic examples that rework or quote another, and return the rest with their candidate term counts.

    Repetition makes the rare words in such texts toxic-leaning, so those words can identify the duplicates.
    """
    term_counts = _find_toxic_leaning_terms(examples, deobfuscator)
    candidates = examples.filter("toxic").select(
        "identity", _extract_candidate_terms(deobfuscator, term_counts)
    )
    doc_terms = materialise(
        candidates.select(
            "identity", explode_outer("found.terms").alias("term")
        ).dropna(),
        "holders",
    )
    first_doc_by_term = materialise(
        doc_terms.groupBy("term")
        .agg(F.min("identity").alias("first"))
        .join(term_counts, "term"),
        "first-holders",
    )
    overlaps = (
        look_up(doc_terms, first_doc_by_term, "term", "toxic")
        .groupBy("identity", "first")
        .count()
    )
    max_overlap = F.max(when(col("first") != col("identity"), col("count")))
    is_duplicate = (
        max_overlap >= greatest(lit(_MIN_DUPLICATE_TERMS), F.sum("count") / 2)
    ).alias("is_copy")
    duplicate_ids = (
        overlaps.groupBy("identity")
        .agg(is_duplicate)
        .filter("is_copy")
        .select("identity")
    )
    duplicate_ids = broadcast_if_small(materialise(duplicate_ids, "copies"))
    duplicate_counts = (
        doc_terms.join(duplicate_ids, "identity", "semi").groupBy("term").count()
    )
    term_counts = term_counts.join(duplicate_counts, "term", "left").selectExpr(
        "term", "toxic - zeroifnull(count) AS toxic", "clean"
    )
    return examples.join(duplicate_ids, "identity", "anti"), term_counts


def _extract_terms(tokens: pa.StringArray) -> EncodedWords:
    """Extract the words in each token, plus the stem of each word that is long enough to have one."""
    words = dictionary_encode_words(pc.split_pattern_regex(tokens, r"[^\pL\pM]+"))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH), "", "-"
    )
    stems = pc.if_else(pc.greater(pc.utf8_length(stems), _STEM_LENGTH), stems, "")
    interleaved = pa.concat_arrays([words.vocabulary, stems]).take(
        np.arange(2 * len(stems)).reshape(2, -1).T.ravel()
    )
    word_forms = dictionary_encode_words(
        to_list_array(interleaved, np.arange(0, len(interleaved) + 1, 2))
    )
    term_ids = words.spelled_with(to_list_array(word_forms.ids, word_forms.offsets))
    return EncodedWords(
        word_forms.vocabulary, term_ids.flatten().to_numpy(), list_offsets(term_ids)
    )


def _get_distinct_term_ids(
    tokens: EncodedWords, terms: EncodedWords, id_map: np.ndarray
) -> pa.ListArray:
    """Return each text's distinct term IDs after applying ``id_map``, dropping terms that map to -1."""
    mapped_ids = id_map[terms.ids]
    ids_by_text = tokens.spelled_with(
        to_list_array(
            mapped_ids[mapped_ids >= 0],
            lengths_to_offsets(mapped_ids >= 0)[terms.offsets],
        )
    )
    pairs = np.sort(
        offsets_to_row_indices(list_offsets(ids_by_text)) << 32
        | ids_by_text.flatten().to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return to_list_array(
        pairs.astype(np.int32),
        np.searchsorted(pairs >> 32, np.arange(len(ids_by_text) + 1)),
    )


def _match_listed_terms(
    tokens: EncodedWords, lexicon_terms: pa.StringArray
) -> pa.StructArray:
    """Return each text's matching indices in ``lexicon_terms`` as ``terms`` and its word count as ``words``."""
    terms = _extract_terms(tokens.vocabulary)
    lexicon_indices = (
        pc.index_in(terms.vocabulary, lexicon_terms).fill_null(-1).to_numpy()
    )
    return to_struct_array(
        terms=_get_distinct_term_ids(tokens, terms, lexicon_indices),
        words=np.diff(tokens.offsets),
    )


def _build_term_filter(lexicon: DataFrame) -> Callable[[pa.StringArray], np.ndarray]:
    """Build a fixed-size Bloom filter for use in tasks. It accepts all lexicon terms and a few false positives."""
    bits = lexicon.select((crc32("term") % _FILTER_BITS).cast("int").alias("bit"))
    blocks = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()

    def might_contain(terms: pa.StringArray) -> np.ndarray:
        term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        block, bit = np.divmod(
            np.fromiter(map(zlib.crc32, term_bytes), np.int64) % _FILTER_BITS, 64
        )
        return (bitmap[block] >> bit & 1).astype(bool)

    return might_contain


def _extract_candidate_terms(deobfuscator: Deobfuscator, lexicon: DataFrame) -> Column:
    """Extract each text's word count (``words``) and lexicon ``terms``, including Bloom filter false positives."""
    might_contain = _build_term_filter(lexicon)

    def find_terms(texts: pa.StringArray) -> pa.StructArray:
        tokens = deobfuscator.restored_pieces(texts)
        terms = _extract_terms(tokens.vocabulary)
        term_ids = _get_distinct_term_ids(
            tokens,
            terms,
            np.where(
                might_contain(terms.vocabulary), np.arange(len(terms.vocabulary)), -1
            ),
        )
        candidate_terms = to_list_array(
            terms.vocabulary.take(term_ids.flatten()), list_offsets(term_ids)
        )
        return to_struct_array(terms=candidate_terms, words=np.diff(tokens.offsets))

    return map_chunks_to_column(
        find_terms, "terms array<string>, words long", col("text")
    ).alias("found")


def _compute_evidence_by_join(
    texts: DataFrame,
    deobfuscator: Deobfuscator,
    lexicon: DataFrame,
    probability: Column,
) -> DataFrame:
    """Compute ``copies``, ``words`` and ``evidence`` for each distinct ``text``, keyed by the other columns.

    Evidence is the sum of ``probability`` over the text's terms. Summing as decimals makes it order-independent.
    """
    keys = texts.drop("text").columns
    candidates = texts.select(
        *keys, _extract_candidate_terms(deobfuscator, lexicon)
    ).select(*keys, "found.*")
    aggregations = [
        count("*").alias("copies"),
        first("words").alias("words"),
        first("terms").alias("terms"),
    ]
    candidates = materialise(candidates.groupBy(*keys).agg(*aggregations), "findings")
    matched_terms = look_up(
        candidates.select(*keys, explode("terms").alias("term")),
        lexicon,
        "term",
        "holders",
    )
    evidence_df = matched_terms.groupBy(*keys).agg(
        F.sum(probability.cast("decimal(18, 17)")).cast("double").alias("evidence")
    )
    return (
        candidates.drop("terms")
        .join(evidence_df, keys, "left")
        .fillna({"evidence": 0.0})
    )


def _find_toxic_leaning_terms(
    examples: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Return the document frequencies of each ``term`` that occurs in more ``toxic`` than ``clean`` examples.

    The first pass counts all toxic examples and a sample of clean ones. The remaining examples can only increase
    clean counts, so terms that are not yet toxic-leaning can be pruned before the second pass shuffles them.
    The split does not affect the result.
    """
    toxic_count, clean_count = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    random_value = stable_random(col("identity"), "early examples")
    in_first_pass = col("toxic") | (
        random_value * clean_count < _EARLY_CLEAN_PER_TOXIC * toxic_count
    )
    term_counts = materialise(
        _count_document_frequencies(
            examples.filter(in_first_pass), deobfuscator
        ).filter("toxic > clean"),
        "terms",
    )
    if clean_count <= _EARLY_CLEAN_PER_TOXIC * toxic_count:
        return term_counts
    return materialise(
        _count_document_frequencies(
            examples.filter(~in_first_pass), deobfuscator, term_counts
        ).filter("toxic > clean"),
        "terms",
    )


def _count_document_frequencies(
    examples: DataFrame, deobfuscator: Deobfuscator, so_far: DataFrame | None = None
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``term``.

    If ``so_far`` is given, add to those counts and skip all other terms, apart from Bloom filter false positives.
    """
    might_contain = None if so_far is None else _build_term_filter(so_far)

    def count_chunk(texts: pa.StringArray, labels: pa.BooleanArray) -> dict:
        tokens = deobfuscator.restored_pieces(texts)
        terms = _extract_terms(tokens.vocabulary)
        term_ids = _get_distinct_term_ids(
            tokens, terms, np.arange(vocab_size := len(terms.vocabulary))
        )
        toxic_ids, clean_ids = (
            term_ids.filter(mask).flatten().to_numpy()
            for mask in (labels, pc.invert(labels))
        )
        counts = {
            "toxic": np.bincount(toxic_ids, minlength=vocab_size),
            "clean": np.bincount(clean_ids, minlength=vocab_size),
        }
        is_candidate = (
            np.ones(vocab_size, bool)
            if might_contain is None
            else might_contain(terms.vocabulary)
        )
        return {
            "term": terms.vocabulary.filter(is_candidate),
            **{label: values[is_candidate] for label, values in counts.items()},
        }

    partial_counts = map_chunks_to_rows(
        examples.select("text", "toxic"),
        count_chunk,
        "term string, toxic long, clean long",
    )
    if so_far is not None:
        partial_counts = partial_counts.unionByName(so_far)
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_lexicon(term_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return each toxic-leaning ``term`` with its probability (``chance``) and a leave-one-out variant per class."""
    toxic, clean = col("toxic"), col("clean")
    return term_counts.filter(toxic > clean).select(
        "term",
        (toxic + clean).alias("holders"),
        _toxic_probability(toxic, clean, base_rate).alias("chance"),
        _toxic_probability(toxic - 1, clean, base_rate).alias("chance_without_toxic"),
        _toxic_probability(toxic, clean - 1, base_rate).alias("chance_without_clean"),
    )


def _toxic_probability(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Return the probability that a term is toxic given its document frequencies, or 0 if ``toxic <= clean``."""
    toxic_log_ratio, clean_log_ratio = np.log(
        [
            _TOXIC_TERM_PRECISION / base_rate,
            (1 - _TOXIC_TERM_PRECISION) / (1 - base_rate),
        ]
    )
    log_odds = (
        toxic * float(toxic_log_ratio)
        + clean * float(clean_log_ratio)
        + float(np.log(_TOXIC_TERM_PRIOR))
    )
    return when(toxic > clean, sigmoid(log_odds)).otherwise(0.0)


def _features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(words)),
            np.log(evidence + _EVIDENCE_FLOOR),
            np.log(words + _LENGTH_FLOOR),
        ]
    )


def _fit_logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method on centred features, regularised towards predicting clean."""
    means = features.sum(axis=0) / max(1, len(features)) * [0, 1, 1]
    centred, weights = features - means, (prior := np.array([-2.0, 0.0, 0.0]))
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(centred @ weights)
        hessian = (centred.T * scores * (1 - scores)) @ centred + _PENALTY * np.eye(
            len(prior)
        )
        weights = weights - np.linalg.solve(
            hessian, centred.T @ (scores - labels) + _PENALTY * (weights - prior)
        )
    return weights - [weights @ means, 0, 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
