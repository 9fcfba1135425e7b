"""Restore words obfuscated by leetspeak, homoglyphs, inserted spaces or repeated characters.

The text is treated as the output of a noisy channel. Each character has one or more candidates, each with a cost:
the character itself, a substituted letter, or a deletion. The candidates form a lattice, and the Viterbi algorithm
finds the path with the lowest combined channel and language model cost. The language model is trained on the
whole corpus and gives the probability of each letter given the previous three in the same word.

A lattice ends at whitespace, unless the model indicates that the space may split a word.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabsieve.llm.ragged import (
    EncodedWords,
    to_list_array,
    code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from tabsieve.llm.tasks import map_chunks_to_column, aggregate_counts, sanitise_text

# Candidate Latin letters for digits, symbols, and Cyrillic and Greek homoglyphs.
_CHARACTER_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "tl",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "¢": "c"},
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
    },
    **{"α": "a", "ι": "i", "ο": "o", "υ": "u"},
}
_MASK, _MASKED = "*", "aeiou"
_SEPARATORS = ".-_*~/"
_INVISIBLE_SEPARATORS = " \u00ad\u200b\u200c\u200d\u2060"

# Lattice placeholder for whitespace that may or may not be a word boundary.
_AMBIGUOUS_SPACE = "\t"

# Channel model costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 1.5
_DROPPED_SEPARATOR_COST = 2.0
_DROPPED_DOUBLE_COST = 6.0
_DROPPED_REPEAT_COST = 0.5
_DROPPED_SPACE_COST = 8.0

# The language model treats all non-letters alike, but unobfuscated words are rarely adjacent to a digit or symbol.
_UNUSUAL_BOUNDARY_COST = 8.0

# Foreign words have low probability whether split or merged. A space is only removed if the average cost of the
# letters after it would be below this threshold.
_FAMILIAR_LETTER_COST = 2.5

# The model's symbols are the word boundary, a to z, and five buckets for all other letters.
_BOUNDARY_SYMBOL = 0
_NUM_SYMBOLS = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_EPSILON = -1

# Costs are scaled by this factor and stored as integers. Tokens longer than the lattice length are split up.
_COST_SCALE = 16
_LATTICE_LENGTH = 64
_COST_BITS = 20

_SINGLE_CHARACTER_PATTERN = r"""^["(]?[\pL\pN@$!+][.,;:!?")]*$"""
_MIN_SPACED_CHARACTERS = 3


@dataclass(frozen=True)
class Deobfuscator:
    """Character n-gram language model that stores the cost of each symbol in each context."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Count within-word character 4-grams over the full ``text`` of each row and apply Witten-Bell smoothing."""
        counts = aggregate_counts(
            docs.select(sanitise_text("text")),
            _count_ngrams,
            _NUM_SYMBOLS**_NGRAM_ORDER,
        )
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            num_types = np.count_nonzero(ngram_counts, axis=-1, keepdims=True) + 1
            probs = (ngram_counts + num_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        return cls(np.rint(-_COST_SCALE * np.log(probs)).astype(np.int16).ravel())

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``restored``: the most likely original of ``text``, lowercased and single-spaced.

        Null or blank text produces an empty string. Ties are resolved in favour of the literal text.
        """

        def restore_texts(texts: pa.StringArray) -> pa.StringArray:
            tokens = self.restored_pieces(texts)
            return pc.binary_join(
                to_list_array(tokens.vocabulary.take(tokens.ids), tokens.offsets), " "
            )

        return docs.withColumn(
            "restored",
            map_chunks_to_column(restore_texts, "string", sanitise_text("text")),
        )

    def restored_pieces(self, texts: pa.StringArray) -> EncodedWords:
        """Split a task's texts on whitespace and return the restored tokens. Each distinct token is decoded once."""
        tokens = _merge_spaced_letters(split_words(texts))
        restored = self._decoded(tokens.vocabulary)
        merged = _merge_token_runs(
            tokens,
            *self._doubtful_runs(tokens._replace(vocabulary=restored)),
            _AMBIGUOUS_SPACE
        )
        restored_runs = pc.replace_substring(
            self._decoded(merged.vocabulary[len(restored) :]), _AMBIGUOUS_SPACE, " "
        )
        return merged._replace(vocabulary=pa.concat_arrays([restored, restored_runs]))

    def _doubtful_runs(self, tokens: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the token runs around spaces that are likely to split a word."""
        points, offsets = code_points(tokens.vocabulary)
        ngrams = _encode_ngrams(points)
        next_ids = tokens.ids[1:]
        end_ngrams = ngrams[offsets[1:] - 1][tokens.ids[:-1]]
        in_first_word = ngrams[offsets[:-1]][next_ids] != _BOUNDARY_SYMBOL
        can_merge = (
            (end_ngrams != _BOUNDARY_SYMBOL)
            & in_first_word
            & (np.diff(offsets_to_row_indices(tokens.offsets)) == 0)
        )

        # Removing the space saves an end-of-word cost and changes the context of the next word's first symbols.
        saving, excess_cost = self.costs[end_ngrams], 0
        for step in range(_NGRAM_ORDER - 1):
            ngram = ngrams.take(offsets[:-1] + step, mode="clip")[next_ids]
            merged_cost = self.costs[
                (end_ngrams * _NUM_SYMBOLS**step + ngram) % len(self.costs)
            ]
            gain = self.costs[ngram] - merged_cost
            is_letter = ngram % _NUM_SYMBOLS != _BOUNDARY_SYMBOL
            # Do not penalise an unlikely ending of the merged word, since the next token may continue it.
            saving += gain * (in_first_word & (is_letter | (gain > 0)))
            in_first_word &= is_letter
            excess_cost += in_first_word * (
                merged_cost - round(_COST_SCALE * _FAMILIAR_LETTER_COST)
            )

        can_merge &= excess_cost < 0
        is_ambiguous = np.pad(
            can_merge & (saving > _COST_SCALE * _DROPPED_SPACE_COST), 1
        )
        in_run = can_merge & (is_ambiguous[:-2] | is_ambiguous[1:-1] | is_ambiguous[2:])
        starts, last_indices = (
            np.flatnonzero(np.diff(in_run, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        return starts, last_indices - starts + 1

    def _decoded(self, tokens: pa.StringArray) -> pa.StringArray:
        points, offsets = code_points(_normalise_tokens(tokens))
        arcs = _build_lattice_arcs(points, offsets)

        lattice_counts = -(-np.diff(offsets) // _LATTICE_LENGTH)
        starts = np.repeat(
            offsets[:-1], lattice_counts
        ) + _LATTICE_LENGTH * concat_ranges(
            np.zeros_like(lattice_counts), lattice_counts
        )
        lengths = np.diff(starts, append=len(points))
        has_alternatives = (
            arcs.offsets[starts + lengths] - arcs.offsets[starts] > lengths
        )
        decoded_points = points.astype(np.int32)
        for positions, best_arcs in self._cheapest_paths(
            arcs, starts[has_alternatives], lengths[has_alternatives]
        ):
            decoded_points[positions] = arcs.points[best_arcs]
        restored = (
            decoded_points[decoded_points != _EPSILON]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return pc.split_pattern(pa.array([restored]), "\n").flatten()[:-1]

    def _cheapest_paths(
        self, arcs: "_Arcs", starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run vectorised Viterbi over all lattices. Return each step's positions and chosen arcs, last step first."""
        lattice = np.arange(len(starts))
        context, cost, active_paths, steps = (
            np.zeros_like(lattice),
            np.zeros_like(lattice),
            lattice,
            [],
        )
        while len(lattice):
            position = starts[lattice] + len(steps)
            fan_out = arcs.offsets[position + 1] - arcs.offsets[position]
            path = np.repeat(np.arange(len(position)), fan_out)
            arc = concat_ranges(arcs.offsets[position], fan_out)
            lattice, context, symbol = lattice[path], context[path], arcs.symbols[arc]
            ngram = context * _NUM_SYMBOLS + symbol
            is_silent = (symbol == _EPSILON) | (ngram == _BOUNDARY_SYMBOL)
            cost = (
                cost[path] + arcs.costs[arc] + np.where(is_silent, 0, self.costs[ngram])
            )
            context = np.where(
                is_silent, context, ngram % _NUM_CONTEXTS * (symbol != _BOUNDARY_SYMBOL)
            )

            # Keep only the lowest-cost path per context, or the lowest-cost path overall at the end of a lattice.
            is_final = lengths[lattice] == len(steps) + 1
            state = lattice * _NUM_CONTEXTS + context * ~is_final
            order = np.argsort(state << _COST_BITS | cost, kind="stable")
            best = order[np.diff(state[order], prepend=-1) > 0]
            steps.append(
                (
                    position[path[best]],
                    arc[best],
                    active_paths[path[best]],
                    np.flatnonzero(is_final[best]),
                )
            )
            active_paths = np.flatnonzero(~is_final[best])
            lattice, context, cost = (
                values[best[active_paths]] for values in (lattice, context, cost)
            )

        backtrace = []
        path_indices = np.empty(0, np.int64)
        for positions, step_arcs, backpointers, final_indices in reversed(steps):
            path_indices = np.concatenate([path_indices, final_indices])
            backtrace.append((positions[path_indices], step_arcs[path_indices]))
            path_indices = backpointers[path_indices]
        return backtrace


class _Arcs(NamedTuple):
    """Candidate lattice arcs for each character, with the literal character first."""

    offsets: np.ndarray
    points: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def _build_lattice_arcs(points: np.ndarray, offsets: np.ndarray) -> _Arcs:
    symbols = _encode_symbols(points)
    is_substitute = _is_one_of(points, _CHARACTER_SUBSTITUTIONS)
    is_letter = symbols != _BOUNDARY_SYMBOL
    # In tokens without letters, treat digits and symbols as ordinary numbers and punctuation.
    has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    is_substitute &= has_letter
    in_word = is_letter | is_substitute

    is_repeat = (points == np.roll(points, 1)) & in_word
    in_long_run = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_separator = (
        _is_one_of(points, _SEPARATORS) & np.roll(in_word, 1) & np.roll(in_word, -1)
    )
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_filler = is_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_filler |= _is_one_of(points, _INVISIBLE_SEPARATORS) & has_letter
    is_exclamation = (points == ord("!")) & ~np.roll(is_letter, -1)
    is_unusual = is_filler | is_substitute & ~is_repeat & ~is_exclamation

    deletions = [
        (in_long_run & is_letter, _DROPPED_REPEAT_COST),
        (is_repeat & ~(in_long_run & is_letter), _DROPPED_DOUBLE_COST),
        (is_separator & ~is_filler, _DROPPED_SEPARATOR_COST),
        (is_filler, 0.0),
        (points == ord(_AMBIGUOUS_SPACE), _DROPPED_SPACE_COST),
    ]
    edits = [(np.flatnonzero(mask), _EPSILON, cost) for mask, cost in deletions]
    substitute_indices = is_substitute.nonzero()[0]
    for char, letters in _CHARACTER_SUBSTITUTIONS.items():
        edits += [
            (
                substitute_indices[points[substitute_indices] == ord(char)],
                ord(letter),
                _SUBSTITUTION_COST,
            )
            for letter in letters
        ]
    masked_indices = np.flatnonzero(
        (points == ord(_MASK)) & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )
    edits += [(masked_indices, ord(letter), _SUBSTITUTION_COST) for letter in _MASKED]
    is_unusual[masked_indices] = True

    positions, replacements, costs = zip(*edits)
    counts, positions = [len(indices) for indices in positions], np.concatenate(
        positions
    )
    replacements = np.repeat(replacements, counts)
    costs = np.repeat(costs, counts)
    return _Arcs(
        lengths_to_offsets(1 + np.bincount(positions, minlength=len(points))),
        np.insert(points.astype(np.int32), positions + 1, replacements),
        np.insert(
            symbols,
            positions + 1,
            np.where(
                replacements == _EPSILON,
                _EPSILON,
                _encode_symbols(replacements.clip(0)),
            ),
        ),
        np.insert(
            is_unusual * np.int16(_COST_SCALE * _UNUSUAL_BOUNDARY_COST),
            positions + 1,
            _COST_SCALE * costs,
        ),
    )


def _is_one_of(points: np.ndarray, characters: str | dict[str, str]) -> np.ndarray:
    table = np.zeros(ord(max(characters)) + 2, bool)
    table[[ord(character) for character in characters]] = True
    return table.take(points, mode="clip")


def _encode_symbols(points: np.ndarray) -> np.ndarray:
    is_ascii_letter = (points >= ord("a")) & (points <= ord("z"))
    symbols = ((points - (ord("a") - 1)) * is_ascii_letter).astype(np.int8)
    non_ascii = np.flatnonzero(points > 127)
    symbols[non_ascii] = np.strings.isalpha(
        points[non_ascii].astype(np.uint32).view("U1")
    ) * (27 + points[non_ascii] % 5)
    return symbols


def _normalise_tokens(tokens: pa.StringArray) -> pa.StringArray:
    """Lowercase tokens and convert full-width, circled and mathematical letters to their plain forms (NFKC)."""
    may_change = pc.match_substring_regex(tokens, r"[^\x00-\x7FÀ-ÿ]")
    # Use unicodedata because Arrow's normalisation leaves accented letters decomposed.
    normalised = [
        unicodedata.normalize("NFKC", token)
        for token in tokens.filter(may_change).to_pylist()
    ]
    return pc.utf8_lower(
        pc.replace_with_mask(tokens, may_change, pa.array(normalised, pa.string()))
    )


def _encode_ngrams(points: np.ndarray) -> np.ndarray:
    """Encode each character's symbol and its preceding context within the word as a single integer."""
    symbols = _encode_symbols(points).astype(np.int32)
    ngrams, in_word = symbols.copy(), True
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _BOUNDARY_SYMBOL
        ngrams += prev_symbols * in_word * _NUM_SYMBOLS**lag
    return ngrams


def _count_ngrams(table: np.ndarray, texts: pa.StringArray) -> None:
    tokens = split_words(texts)
    points, offsets = code_points(_normalise_tokens(tokens.vocabulary))
    ngrams = _encode_ngrams(points)
    np.add.at(
        table,
        ngrams,
        np.repeat(tokens.uses(), np.diff(offsets)) * (ngrams != _BOUNDARY_SYMBOL),
    )


def _merge_spaced_letters(tokens: EncodedWords) -> EncodedWords:
    """Merge each run of single characters that could be a spaced-out word into one token, keeping the spaces."""
    is_single_char = pc.match_substring_regex(
        tokens.vocabulary, _SINGLE_CHARACTER_PATTERN
    ).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(is_single_char[tokens.ids])
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | np.isin(positions, tokens.offsets)
    )
    lengths = np.diff(run_starts, append=len(positions))
    starts, lengths = (
        values[lengths >= _MIN_SPACED_CHARACTERS]
        for values in (positions[run_starts], lengths)
    )
    return _merge_token_runs(tokens, starts, lengths, " ")


def _merge_token_runs(
    tokens: EncodedWords, starts: np.ndarray, lengths: np.ndarray, separator: str
) -> EncodedWords:
    """Replace each run of tokens with a single merged token appended to the vocabulary."""
    parts = tokens.vocabulary.take(tokens.ids[concat_ranges(starts, lengths)])
    vocabulary = pa.concat_arrays(
        [
            tokens.vocabulary,
            pc.binary_join(
                to_list_array(parts, lengths_to_offsets(lengths)), separator
            ),
        ]
    )
    ids = tokens.ids.copy()
    drop_indices = concat_ranges(starts + 1, lengths - 1)
    ids[starts] = len(tokens.vocabulary) + np.arange(len(starts))
    return EncodedWords(
        vocabulary,
        np.delete(ids, drop_indices),
        tokens.offsets - np.searchsorted(drop_indices, tokens.offsets),
    )
