"""A byte-pair encoding (BPE) vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabsieve.llm.ragged import (
    EncodedWords,
    to_list_array,
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

DEFAULT_FILE = "word_bpe_49k.json"

# Fast path: Latin or Russian letters surrounded by ASCII punctuation, except apostrophes and the "<" of special tokens.
# Matching pieces only need lowercasing and a simple split; all others fall back to the tokenizer's own rules.
_PUNCTUATION = r"[!-&(-/:;=-@\[-`{-~]*"
_SIMPLE_WORD_PATTERN = rf"^(?P<before>{_PUNCTUATION})(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]*)(?P<after>{_PUNCTUATION})$"
_PLAIN_EXAMPLE = '("Äb\t cЖ"),'
_PLAIN_EXAMPLE_WORDS = ['("', "äb", "cж", '"),']

# Words of up to this many bytes are merged in vectorised batches; longer words are merged individually using a heap.
SHORT_WORD_BYTES = 48


class Vocabulary:
    """Tokens and merge rules of a tokenizer that lowercases, drops whitespace and uses an end-of-word suffix.

    The file is read on the machine that launches the application; ``path`` defaults to a file in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None) -> None:
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        model = spec["model"]
        word_suffix = spec["model"].get("end_of_word_suffix")
        if (
            model["type"] != "BPE"
            or not word_suffix
            or model.get("continuing_subword_prefix")
        ):
            raise ValueError(
                "The tokenizer must be a BPE model that marks the ends of words."
            )
        # Only normalise and split; the byte-to-character mapping that follows is replaced by a lookup table.
        overrides = {
            "added_tokens": [],
            "pre_tokenizer": spec["pre_tokenizer"]["pretokenizers"][0],
        }
        self._splitter = Tokenizer.from_str(
            json.dumps(
                spec | overrides | {"model": model | {"vocab": {}, "merges": []}}
            )
        )
        if self._split_by_rules(_PLAIN_EXAMPLE) != _PLAIN_EXAMPLE_WORDS:
            raise ValueError(
                "The tokenizer must lower-case, drop white space and part letters from punctuation."
            )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )
        token_to_id = model["vocab"] | self._special_ids
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._byte_ids = np.array(
            [
                [token_to_id[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            token_to_id[left] * len(self.tokens) + token_to_id[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        if len(self._ranks) < len(merges):
            raise ValueError("The tokenizer lists a merge twice.")
        self._pairs = pd.Index(list(self._ranks))
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges]
        )

    def words_in(self, pieces: pa.StringArray) -> EncodedWords:
        """Split text pieces containing no ASCII whitespace into normalised words. A special token is one word."""
        parts = pc.extract_regex(pieces, _SIMPLE_WORD_PATTERN)
        is_simple = parts.is_valid().to_numpy(zero_copy_only=False)
        by_part = pc.utf8_lower(pa.concat_arrays(parts.drop_null().flatten()))
        by_piece = by_part.take(np.arange(len(by_part)).reshape(3, -1).T.ravel())
        simple_words = to_list_array(by_piece, np.arange(0, len(by_piece) + 1, 3))
        fallback_words = [
            self._split_piece(piece) for piece in pieces.filter(~is_simple).to_pylist()
        ]
        return dictionary_encode_words(
            interleave_by_mask(
                is_simple, simple_words, pa.array(fallback_words, simple_words.type)
            )
        )

    def merged(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word's bytes as token IDs, merging the leftmost lowest-ranked pair until no merge applies."""
        data, offsets = utf8_bytes(words)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        lengths = np.diff(offsets)
        symbols = self._byte_ids[0][data]
        symbols[last_indices] = self._byte_ids[1][data[last_indices]]
        for token, token_id in self._special_ids.items():
            is_token = pc.equal(words, token).to_numpy(zero_copy_only=False)
            symbols[starts[is_token]], lengths[is_token] = token_id, 1

        token_counts = self._merge_short_words(symbols, starts, lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids = self._merge_long_word(
                symbols[starts[word_idx] : last_indices[word_idx] + 1].tolist()
            )
            (
                symbols[starts[word_idx] : starts[word_idx] + len(ids)],
                token_counts[word_idx],
            ) = ids, len(ids)
        return to_list_array(
            symbols[concat_ranges(starts, token_counts)].astype(np.int32),
            lengths_to_offsets(token_counts),
        )

    def _split_piece(self, piece: str) -> list[str]:
        words = []
        for part in self._special.split(piece):
            words += [part] if part in self._special_ids else self._split_by_rules(part)
        return words

    def _split_by_rules(self, text: str) -> list[str]:
        normalised = self._splitter.normalizer.normalize_str(text)
        return [
            word
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Overwrite the leading symbols of each short word with its token IDs and return the token counts.

        Words of equal width are processed as one matrix, widest first. Each merge removes one symbol, so merged
        rows carry over to the next width.
        """
        token_counts = lengths.copy()
        max_width = min(SHORT_WORD_BYTES, lengths.max(initial=0))
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[starts[new_indices, None] + np.arange(width)]]
            )
            pairs = rows[:, :-1] * len(self.tokens) + rows[:, 1:]
            ranks = np.full(rows.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Unmergeable pairs have rank -1, which becomes the maximum value when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), merge_pos]

            done = rank < 0
            (
                symbols[starts[word_indices[done], None] + np.arange(width)],
                token_counts[word_indices[done]],
            ) = (rows[done], width)
            word_indices = word_indices[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            rank = rank[~done]
            rows = np.where(
                np.arange(width - 1) > merge_pos[:, None], rows[:, 1:], rows[:, :-1]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged_ids[rank]
        return token_counts

    def _merge_long_word(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges in ``O(n log n)`` using a heap and a linked list. Removed symbols are set to None."""
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 2))
        symbols.append(None)

        def get_pair_rank(left: int) -> int | None:
            if symbols[left] is None or symbols[next_idx[left]] is None:
                return None
            return self._ranks.get(
                symbols[left] * len(self.tokens) + symbols[next_idx[left]]
            )

        heap = sorted(
            (rank, left)
            for left in range(len(symbols))
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged_ids[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed_idx in (prev_idx[left], left):
                if (rank := get_pair_rank(changed_idx)) is not None:
                    heapq.heappush(heap, (rank, changed_idx))
        return [symbol for symbol in symbols if symbol is not None]


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine arrays split by ``mask``, taking ``true_values`` where it is true and ``false_values`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onwards."""
    invisible = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]
