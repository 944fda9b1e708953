"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from assayer.llm.steps import WorkerBroadcast
from assayer.llm.words import (
    NOT_SPACE,
    Words,
    binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    ranges,
    select_texts,
)

# Limits of the per-worker token id cache: number of words, and bytes per word.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

ID_TYPE = np.dtype("<u4")


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    piece_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``eos_id`` and split into pieces of at most ``piece_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows produce duplicate pieces, and rows with a null id are dropped.

    ``by_word`` encodes each distinct word once, which is several times faster. Use it only with
    tokenizers that split on whitespace and discard it, for which it produces identical ids. The
    tokenizer file is read on the driver, so executors do not need a copy.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerBroadcast(docs.sparkSession, _Encoder(tokenizer_json, by_word))

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // piece_length)
        rows = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            token_counts[rows] - piece_idx * piece_length, piece_length
        )
        packed_ids = binary_array(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize)
        return [
            batch["doc_id"].take(rows),
            piece_idx,
            piece_idx * piece_length,
            lengths,
            packed_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs), tokenize_batch, schema)


class _Encoder:
    """A tokenizer with a word cache. One instance is shared by all tasks on a worker."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._cache = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting the texts."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), False, False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                np.array([len(part) for part in ids])
            )
        words = Words(texts, NOT_SPACE)
        vocabulary, codes = words.vocabulary()
        data, offsets = flatten_bytes(self._ids_of(vocabulary).take(codes))
        return data.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's packed ids. Scanning the cache avoids a cache-sized hash table."""
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        encoded = pa.table(
            {"word": cache_misses, "ids": self._encode_words(cache_misses)}
        )
        if len(self._cache) < MAX_CACHED_WORDS:
            cacheable = encoded.filter(
                pc.less_equal(pc.binary_length(cache_misses), MAX_CACHED_WORD_BYTES)
            )
            self._cache = pa.concat_tables([self._cache, cacheable])[:MAX_CACHED_WORDS]
        lookup = pa.concat_tables([cache_hits, encoded]).combine_chunks()
        return (
            lookup["ids"]
            .take(pc.index_in(words, lookup["word"].combine_chunks()))
            .combine_chunks()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize)
