"""Language identification for whole texts and for spans within mixed-language texts.

A word is a run of letters in a single script, and only languages that use that script are candidates for it. Each
candidate scores the word by its character 1- to 3-grams. The Viterbi algorithm then labels the words, with a
penalty for each language switch, and the text is assigned the language that covers the most letters.
"""

import sys
import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, size, struct

from tabsieve.llm.ragged import (
    to_list_array,
    to_struct_array,
    code_points,
    offsets_to_row_indices,
)
from tabsieve.llm.tasks import (
    CHUNK_SIZE,
    map_chunks_to_column,
    aggregate_counts,
    sanitise_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5

# Unicode ranges for each script. Letters outside these ranges share one catch-all script.
_SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_SCRIPT = 0
_OTHER_SCRIPT = len(_SCRIPT_RANGES) + 1
_COMBINING_MARK_RANGE = range(0x0300, 0x1F000)

# A language is considered to use a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_RATIO = 0.02

_MAX_NGRAM_ORDER = 3
_NGRAM_HASH_BITS = 16
_CELLS_PER_LANGUAGE = 2**_NGRAM_HASH_BITS + _OTHER_SCRIPT + 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Weight of the cross-language average used to smooth each language's n-gram frequencies.
_SMOOTHING = 0.02

# Scores are natural log-likelihoods, scaled by this factor and stored as integers.
_SCORE_SCALE = 48
_WORDS_PER_STRIP = 128


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier that stores each language's hashed character n-gram scores and the scripts it uses."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    is_written_in: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Train on the full ``text`` of each row with a non-null ``lang``. Supports up to 256 languages."""
        labelled_df = docs.filter(isnotnull("lang")).select(
            sanitise_text("text"), col("lang").cast("string")
        )
        language_rows = (
            labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart.")
        languages = tuple(sorted(row.lang for row in language_rows))
        alphabet = _Alphabet()

        def update_counts(
            table: np.ndarray, texts: pa.StringArray, labels: pa.StringArray
        ) -> None:
            words = _ScriptWords(texts, alphabet)
            language_ids = pc.index_in(labels, pa.array(languages)).to_numpy()[
                offsets_to_row_indices(words.offsets)
            ]
            language_offsets = np.repeat(
                language_ids.astype(np.intp) * _CELLS_PER_LANGUAGE, words.lengths
            )
            for feature_ids in (
                *words.grams,
                2**_NGRAM_HASH_BITS
                + np.repeat(words.scripts.astype(np.intp), words.lengths),
            ):
                np.add.at(table, language_offsets + feature_ids, 1)

        counts = aggregate_counts(
            labelled_df,
            update_counts,
            len(languages) * _CELLS_PER_LANGUAGE,
            CHUNK_SIZE // 4,
        )
        ngram_freqs, script_freqs = map(
            _normalise_counts,
            np.hsplit(counts.reshape(-1, _CELLS_PER_LANGUAGE), [2**_NGRAM_HASH_BITS]),
        )
        smoothed = (
            ngram_freqs
            + _SMOOTHING * ngram_freqs.sum(axis=0) / max(1, len(languages))
            + 1e-9
        )
        ngram_scores = np.rint(
            _SCORE_SCALE * np.log(smoothed) / _MAX_NGRAM_ORDER
        ).astype(np.int16)
        return cls(languages, ngram_scores, script_freqs >= _MIN_SCRIPT_RATIO)

    def identify(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns, using only ``text``.

        Each span has ``start`` and ``end`` (exclusive) in code points, and ``lang``. The score is the fraction of
        letters in ``lang_pred`` spans multiplied by that language's probability for those spans. Words in a script
        that no known language uses join the surrounding span and do not add to the score. Ties go to the language
        that sorts first. Null text and text without letters get ``und``, a score of 0 and no spans, as does all
        text if the model has no languages. ``switch_penalty`` is in log-likelihood units.
        """
        alphabet = _Alphabet()
        penalty = round(_SCORE_SCALE * switch_penalty)

        def label_spans(texts: pa.StringArray) -> pa.StructArray:
            words = _ScriptWords(texts, alphabet)
            scores = self._word_scores(words, floor=-2 * penalty - 1)
            return self._verdicts(
                words, scores, viterbi_decode(scores, words.offsets, penalty)
            )

        predictions = map_chunks_to_column(
            label_spans,
            "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
            sanitise_text("text") if self.languages else lit(""),
            chunk_size=CHUNK_SIZE // max(4, len(self.languages) // 2),
        )
        return docs.withColumns(
            {name: predictions[name] for name in ("lang_pred", "score", "spans")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows with an identified language scoring at least ``min_score``, leaving columns unchanged.

        A model with no languages cannot score text, so it keeps every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(sanitise_text("text").rlike(r"\p{L}"))
        scored_df = self.identify(docs.select("text", struct("*").alias("row")))
        return scored_df.filter(
            (size("spans") > 0) & (col("score") >= min_score)
        ).select("row.*")

    def _word_scores(self, words: "_ScriptWords", floor: int) -> np.ndarray:
        """Return scores indexed by language and word, relative to each word's best score.

        The floor costs more than switching language and back, so clipping does not affect the best path.
        """
        scores = np.full(
            (max(1, len(self.languages)), len(words.starts)),
            np.iinfo(np.int64).min // 2,
        )
        for lang_scores, table, is_candidate in zip(
            scores, self.gram_scores, self.is_written_in[:, words.scripts]
        ):
            if is_candidate.any():
                np.copyto(
                    lang_scores,
                    words.summed(sum(table[buckets] for buckets in words.grams)),
                    where=is_candidate,
                )
        return np.maximum(scores - scores.max(axis=0), floor).astype(np.int32)

    def _verdicts(
        self, words: "_ScriptWords", scores: np.ndarray, labels: np.ndarray
    ) -> pa.StructArray:
        row_ids = offsets_to_row_indices(words.offsets)
        num_rows = len(words.offsets) - 1
        letter_counts = np.bincount(
            row_ids * len(scores) + labels, words.lengths, num_rows * len(scores)
        ).reshape(num_rows, -1)
        predicted = letter_counts.argmax(axis=1)
        is_predicted = labels == predicted[row_ids]
        logits = (
            np.array(
                [
                    np.bincount(row_ids, lang_scores * is_predicted, num_rows)
                    for lang_scores in scores
                ]
            ).T
            / _SCORE_SCALE
        )
        is_known_script = self.is_written_in.any(axis=0)[words.scripts]
        coverage = np.bincount(
            row_ids, words.lengths * (is_predicted & is_known_script), num_rows
        ) / letter_counts.sum(axis=1).clip(1)
        probs = _normalise_counts(np.exp(logits - logits.max(axis=1, keepdims=True)))

        first_words = np.flatnonzero(
            np.diff(row_ids * len(scores) + labels, prepend=-1)
        )
        last_words = np.flatnonzero(np.diff(row_ids * len(scores) + labels, append=-1))
        names = pa.array([*self.languages, UNDETERMINED])
        ends = words.starts[last_words] + words.lengths[last_words]
        spans = to_struct_array(
            start=words.starts[first_words],
            end=ends,
            lang=names.take(labels[first_words]),
        )
        return to_struct_array(
            lang_pred=names.take(
                np.where(letter_counts.any(axis=1), predicted, len(self.languages))
            ),
            score=coverage * probs[np.arange(num_rows), predicted],
            spans=to_list_array(spans, np.searchsorted(first_words, words.offsets)),
        )


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the Viterbi path through ``scores[language, word]`` for each text delimited by ``offsets``.

    All texts form one sequence, with no switch penalty at the start of a text. The sequence is split into strips
    that are decoded in lockstep. A strip is recomputed whenever the previous strip's final scores differ from its
    initial scores, so the path is exact. Earlier scores stop mattering within a few words, so two passes are
    almost always enough.
    """
    num_languages, num_words = scores.shape
    num_strips = num_words // _WORDS_PER_STRIP + 1
    emissions = np.pad(
        scores, [(0, 0), (0, num_strips * _WORDS_PER_STRIP - num_words)]
    ).reshape(num_languages, num_strips, -1)
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    switch_scores = np.full(num_strips * _WORDS_PER_STRIP, -penalty, np.int32)
    switch_scores[offsets] = 0
    switch_scores = switch_scores.reshape(num_strips, -1).T

    # Score of the best path ending in each language, relative to the best path overall, just before each word.
    path_scores = np.zeros((_WORDS_PER_STRIP + 1, num_languages, num_strips), np.int32)
    stale = np.arange(num_strips)
    while len(stale):
        trellis = path_scores.take(stale, axis=2)
        emission = emissions.take(stale, axis=2)
        switch_score = switch_scores.take(stale, axis=1)
        for step in range(_WORDS_PER_STRIP):
            step_scores = np.maximum(trellis[step], switch_score[step]) + emission[step]
            trellis[step + 1] = step_scores - step_scores.max(axis=0)
        path_scores[:, :, stale] = trellis
        stale = 1 + np.flatnonzero(
            (path_scores[0, :, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        path_scores[0, :, 1:] = path_scores[-1, :, :-1]

    is_switch = (path_scores[:-1] < switch_scores[:, None]) | (
        switch_scores[:, None] == 0
    )
    switch_flags = [
        is_switch[:, language].T.tobytes() for language in range(num_languages)
    ]
    labels = np.empty(num_words, np.int64)
    end = num_words
    while end:
        language = path_scores[
            end % _WORDS_PER_STRIP, :, end // _WORDS_PER_STRIP
        ].argmax()
        start = switch_flags[language].rfind(1, 0, end)
        labels[start:end], end = language, start
    return labels


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


class _Alphabet:
    """Lookup tables indexed by code point: a letter flag, and the script of each letter or combining mark."""

    def __init__(self) -> None:
        self.is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        is_word_char = self.is_letter.copy()
        is_word_char[
            [
                point
                for point in _COMBINING_MARK_RANGE
                if unicodedata.category(chr(point))[0] == "M"
            ]
        ] = True
        self.scripts = np.full(len(is_word_char), _OTHER_SCRIPT, np.uint8)
        for script, blocks in enumerate(_SCRIPT_RANGES.values(), start=1):
            for first, last in blocks:
                self.scripts[first : last + 1] = script
        self.scripts[~is_word_char] = _NO_SCRIPT


class _ScriptWords:
    """A tokenised batch of texts, with each word's start within its text, length, script and hashed n-grams."""

    def __init__(self, texts: pa.StringArray, alphabet: _Alphabet) -> None:
        points, text_offsets = code_points(pc.utf8_lower(texts))
        scripts = alphabet.scripts[points]
        run_starts = np.flatnonzero(np.append(True, scripts[1:] != scripts[:-1]))
        run_lengths = np.diff(run_starts, append=len(points))
        is_word = np.logical_or.reduceat(alphabet.is_letter[points], run_starts)

        word_starts = run_starts[is_word]
        self.lengths = run_lengths[is_word]
        self.offsets = np.searchsorted(word_starts, text_offsets)
        self.scripts = scripts[word_starts]
        self.starts = word_starts - text_offsets[offsets_to_row_indices(self.offsets)]

        # Build 1- to 3-gram hashes incrementally: the character itself, then the previous one, then the next one.
        in_word = np.repeat(is_word, run_lengths)
        masked_points = points * in_word
        hashes = np.uint32(0)
        self.grams = []
        for shift in (0, 1, -1):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(masked_points, shift)[in_word]
            ) * _HASH_MULTIPLIER
            self.grams.append((hashes >> (32 - _NGRAM_HASH_BITS)).astype(np.intp))

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values by word."""
        return np.add.reduceat(
            values, np.cumsum(self.lengths) - self.lengths, dtype=np.int64
        )
