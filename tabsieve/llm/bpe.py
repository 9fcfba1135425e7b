"""Byte-pair encoding (BPE) with a precompiled lexicon of the corpus's frequent words, and decoding.

Spark counts all words. The most frequent are compiled with their token ids into a minimal acyclic transducer, which
each executor fetches once and memory-maps. Other words fall back to applying BPE merges in rank order, so the ids
match those of the ``tokenizers`` library regardless of the lexicon's contents.
"""

import posixpath
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from tabsieve.llm.ragged import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    split_words,
)
from tabsieve.llm.tables import get_top_rows_by_weight, materialise
from tabsieve.llm.tasks import map_chunks_to_column, map_chunks_to_rows, sanitise_text
from tabsieve.llm.transducer import Transducer, compile_transducer
from tabsieve.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary, interleave_by_mask
from tabsieve.sources.files import write_file
from tabsieve.sources.scratch import scratch_folder

LEXICON_WORDS = 100_000


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder with an optional lexicon file on the executors. Without one, merges are applied to every word."""

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    def token_ids(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for a batch of texts."""
        raw_words = split_words(texts)
        words = self.vocabulary.words_in(raw_words.vocabulary)
        return raw_words.spelled_with(
            words.spelled_with(self._word_ids(words.vocabulary))
        )

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        if self.lexicon_file is None:
            return self.vocabulary.merged(words)
        in_lexicon, lexicon_ids = Transducer.mapped(
            SparkFiles.get(self.lexicon_file)
        ).look_up(words)
        return interleave_by_mask(
            in_lexicon, lexicon_ids, self.vocabulary.merged(words.filter(~in_lexicon))
        )


def compile_encoder(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = LEXICON_WORDS
) -> Encoder:
    """Build an encoder whose lexicon holds up to ``max_words`` of the most frequent short words in ``text``.

    Words tied at the cutoff are excluded.
    """
    spark = docs.sparkSession
    counts = count_words(docs, vocabulary).filter(
        f"uses > 1 AND octet_length(word) <= {SHORT_WORD_BYTES}"
    )
    words = (
        get_top_rows_by_weight(materialise(counts, "words"), col("uses"), max_words)
        .toArrow()["word"]
        .to_pylist()
    )
    ids = vocabulary.merged(pa.array(words, pa.string())).to_pylist()
    path = scratch_folder(spark, "lexicon") + ".fst"
    write_file(spark, path, compile_transducer(dict(zip(words, ids))))
    spark.sparkContext.addFile(path)
    return Encoder(vocabulary, posixpath.basename(path))


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each normalised ``word`` in the corpus with its occurrence count as ``uses``."""

    def count_batch(texts: pa.StringArray) -> dict:
        raw_words = split_words(texts)
        words = vocabulary.words_in(raw_words.vocabulary)
        counts = np.bincount(
            words.ids, np.repeat(raw_words.uses(), np.diff(words.offsets))
        )
        return {"word": words.vocabulary, "uses": counts.astype(np.int64)}

    partial_counts = map_chunks_to_rows(
        docs.select(sanitise_text("text")), count_batch, "word string, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, without truncation, padding or added special tokens.

    Null, empty or blank text produces no ids. A special token that appears literally in the text maps to its id.
    Duplicate rows get identical ids, empty input produces empty output, and an existing ``ids`` column is overwritten.
    """
    return docs.withColumn(
        "ids",
        map_chunks_to_column(encoder.token_ids, "array<int>", sanitise_text("text")),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the tokens of ``ids`` joined by spaces.

    End-of-word markers and special tokens are retained. Null and unknown ids are skipped, and a null or empty array
    decodes to an empty string. An existing ``decoded`` column is overwritten.
    """
    tokens = vocabulary.tokens

    def decode_batch(ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_tokens = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = list_offsets(ids)
        if flat_tokens.null_count:
            offsets = lengths_to_offsets(
                flat_tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(flat_tokens.drop_null(), offsets), " ")

    return df.withColumn(
        "decoded",
        map_chunks_to_column(decode_batch, "string", coalesce("ids", array())),
    )
