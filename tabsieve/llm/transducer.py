"""Minimal acyclic finite-state transducer (FST) that maps words to token IDs (Mihov and Maurel 2001).

Each arc consumes one byte or the end-of-word marker and emits zero or more IDs. IDs are emitted on the earliest
arc whose words all share them, and states with identical arcs are merged, so words share both prefixes and
suffixes. The compiled form is a single flat array that can be used without deserialisation.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from tabsieve.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

_END_OF_WORD = 256
_NUM_LABELS = 257
_ACCEPT_STATE = 0
_NO_OUTPUT = 0
_ARRAY_DTYPE = "<i8"
_NUM_SECTIONS = 5


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Build and serialise the minimal transducer that maps exactly the given words to their token IDs."""
    states = {(): _ACCEPT_STATE}
    outputs = {(): _NO_OUTPUT}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, key=lambda word: word[0][depth]):
            arc_words = list(group)
            output_prefix = commonprefix([ids for _, ids in arc_words])
            target = (
                _ACCEPT_STATE
                if label == _END_OF_WORD
                else build_state(arc_words, depth + 1, len(output_prefix))
            )
            arcs.append(
                (
                    label,
                    target,
                    outputs.setdefault(output_prefix[num_emitted:], len(outputs)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            ((*word.encode(), _END_OF_WORD), tuple(ids))
            for word, ids in entries.items()
        ),
        0,
        0,
    )
    arcs = [
        (state * _NUM_LABELS + label, *rest)
        for outgoing, state in states.items()
        for label, *rest in outgoing
    ]
    sections = [
        *np.array(arcs, np.int64).reshape(-1, 3).T,
        lengths_to_offsets([len(ids) for ids in outputs]),
        np.fromiter(chain.from_iterable(outputs), np.int64),
    ]
    return (
        np.concatenate([[len(section) for section in sections], *sections])
        .astype(_ARRAY_DTYPE)
        .tobytes()
    )


class Transducer:
    """Vectorised word lookup in a compiled FST. Arcs are sorted by state and label, and the start state is last."""

    def __init__(self, data: np.ndarray) -> None:
        sections = np.split(data[_NUM_SECTIONS:], np.cumsum(data[: _NUM_SECTIONS - 1]))
        self._keys, self._targets, self._outputs, self._output_offsets, self._ids = (
            sections
        )

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a compiled file, so that all workers on a machine share one copy."""
        return cls(np.asarray(np.memmap(path, _ARRAY_DTYPE, mode="r")))

    @property
    def state_count(self) -> int:
        return int(self._keys[-1]) // _NUM_LABELS + 1 if len(self._keys) else 1

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a boolean mask of the accepted words and the token IDs of each accepted word."""
        data, offsets = utf8_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        starts = offsets[:-1] + np.arange(len(words))
        lengths = np.diff(offsets) + 1
        arc_outputs = np.full(len(labels), _NO_OUTPUT)
        is_accepted = np.zeros(len(words), bool)

        word_indices = np.arange(len(words) if len(self._keys) else 0)
        positions = starts[word_indices]
        states = np.full(len(word_indices), self.state_count - 1)
        while len(word_indices):
            arc_keys = states * _NUM_LABELS + labels[positions]
            arc_indices = np.searchsorted(self._keys[:-1], arc_keys)
            has_arc = self._keys[arc_indices] == arc_keys
            states = self._targets[arc_indices]
            arc_outputs[positions] = self._outputs[arc_indices]
            is_accepted[word_indices[has_arc & (states == _ACCEPT_STATE)]] = True
            is_active = has_arc & (states != _ACCEPT_STATE)
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]

        outputs = arc_outputs[np.repeat(is_accepted, lengths)]
        output_starts = self._output_offsets[outputs]
        output_lengths = self._output_offsets[outputs + 1] - output_starts
        ids = self._ids[concat_ranges(output_starts, output_lengths)].astype(np.int32)
        return is_accepted, to_list_array(
            ids,
            lengths_to_offsets(output_lengths)[
                lengths_to_offsets(lengths[is_accepted])
            ],
        )
