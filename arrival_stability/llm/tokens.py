"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrival_stability.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    chunks,
    expand_runs,
)
from arrival_stability.llm.corpus import sanitize_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_ID_BYTES = 4

TEXT_BYTES_PER_BATCH = 4 << 20
WORDS_PER_CALL = 128
MAX_CACHED_WORDS = 1_500_000
# Inserted between uncached words so that many can be encoded in one call and split apart afterwards.
WORD_SEPARATOR = "~"
# Sample text used to detect whether whitespace or neighboring words affect a word's token ids.
PROBE_TEXT = "  The cat's  hat,\n\nthe\tCAT \r\n 12 3.5 (naïve) 's !! \x0b\x0c end "


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word, provided they do not depend on surrounding text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(PROBE_TEXT) == [
            token for word in PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._divider_ids = self._ids(WORD_SEPARATOR)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = pa.array(
                [self._ids(text.as_py()) for text in texts], pa.list_(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._word_ids = [pa.array([], pa.string())], [
            pa.array([], pa.list_(pa.uint32()))
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, encoding and caching any cache misses.

        Cached words are probed against the smaller input, so the cache does not need its own hash table.
        """
        if sum(map(len, self._words)) > MAX_CACHED_WORDS:
            self._forget()
        indices = pc.index_in(pa.chunked_array(self._words), words)
        hit_indices = indices.drop_null().to_numpy()
        id_chunks = pa.chunked_array(self._word_ids).filter(indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        if len(miss_indices):
            new_words = words.take(miss_indices)
            word_batches = (
                new_words[start : start + WORDS_PER_CALL]
                for start in range(0, len(new_words), WORDS_PER_CALL)
            )
            id_chunks.append(
                pa.concat_arrays(list(map(self._encode_words, word_batches)))
            )
            self._words.append(new_words)
            self._word_ids.append(id_chunks[-1])
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False)
        if len(self._divider_ids) == 1:
            ids = np.array(
                self._ids(f" {WORD_SEPARATOR} ".join(["", *texts, ""])), np.uint32
            )
            is_separator = ids == self._divider_ids[0]
            if is_separator.sum() == len(texts) + 1:
                offsets = np.flatnonzero(is_separator) - np.arange(len(texts) + 1)
                return pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids[~is_separator]
                )
        return pa.array(map(self._ids, texts), pa.list_(pa.uint32()))


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of `max_length` tokens. The last may be shorter.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (packed as little-endian uint32). A null or
    empty text produces only `end_id`. Null document ids stay null, duplicate rows are processed independently, and
    other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_path = Path(tokenizer_file or default_tokenizer_file())
    # Workers reuse a broadcast value across tasks, so an encoder stored in it keeps its word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = tokenizer_broadcast.value
        for batch in chunks(batches, TEXT_BYTES_PER_BATCH):
            if "encoder" not in worker_state:
                worker_state["encoder"] = CachingEncoder(worker_state["definition"])
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            token_counts = np.diff(offsets).astype(np.int64) + 1
            rows, piece_indices = expand_runs(-(-token_counts // max_length))
            lengths = np.minimum(
                token_counts[rows] - piece_indices * max_length, max_length
            )
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": binary_array(
                        terminated_ids, sizes_to_offsets(lengths) * TOKEN_ID_BYTES
                    ),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
