"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import functools
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kerbline.llm.documents import doc_id, one_row_per_id, text_bytes
from kerbline.llm.tasks import map_batches, values

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BATCH_SIZE = 256
_MAX_CACHE_BYTES = 48 << 20

# Fast-path pattern (ASCII letters, then any ASCII punctuation and digits) and words to validate it per tokenizer.
_PLAIN_WORD = re.compile("([A-Za-z]+)([!-@]*)")
_PROBE_WORDS = [
    "a",
    "Thousandfold",
    *[f"ISo{chr(code) * 2}" for code in range(ord("!"), ord("@") + 1)],
]


def tokenizer_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class _CachingEncoder:
    """A per-worker tokenizer that caches token ids by word."""

    def __init__(self, definition: str) -> None:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._ids_of_signs = self._tokenizer.model, functools.lru_cache(
            4096
        )(self._ids_of)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [*_PROBE_WORDS, *[f"x{token}" for token in added_tokens]]
        self._has_shortcut = all(
            self._ids_by_shortcut(word) == self._ids_of(word) for word in probe_words
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in full, bypassing the word cache."""
        id_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in values(texts[start : start + _TEXT_BATCH_SIZE])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_shortcut(self, word: str) -> list[int]:
        """Encode a word. Plain words skip preprocessing, which would only lowercase and split them."""
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in self._model.tokenize(match[1].lower())
            ] + self._ids_of_signs(match[2])
        return self._ids_of(word)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        encode_word = self._ids_by_shortcut if self._has_shortcut else self._ids_of
        return pa.array(
            [encode_word(word.decode(errors="replace")) for word in values(words)],
            _ID_LIST_TYPE,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words via the cache. A full cache evicts its newest entries, mostly rare words."""
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            keep_count = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batches = [
            words.take(misses[i : i + _TEXT_BATCH_SIZE])
            for i in range(0, len(misses), _TEXT_BATCH_SIZE)
        ]
        self._words, self._ids = (
            pa.concat_arrays([self._words, *batches]),
            pa.concat_arrays([self._ids, *map(self._learn, batches)]),
        )
        return self._ids.take(cache_indices)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating its words' token ids, encoding each distinct word once."""
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> _CachingEncoder:
    return _CachingEncoder(definition.value)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of at most ``max_tokens``.

    ``tokenizer_path`` points to a ``tokenizers`` library file, needed only on the driver. Set ``by_word``
    if the tokenizer drops whitespace, so that words can be encoded independently: that is several times
    faster. Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``eos_id``. Missing and duplicate document ids are
    handled by :func:`~kerbline.llm.documents.one_row_per_id`. Other columns are ignored, and empty input
    gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_suffix = np.array([eos_id], ID_TYPE)

    def split_into_pieces(doc_ids: list[int], encoded: pa.ListArray) -> Iterator[tuple]:
        flat_ids = encoded.values.to_numpy()
        for document_id, (begin, end) in zip(
            doc_ids, pairwise(values(encoded.offsets))
        ):
            ids = np.concatenate([flat_ids[begin:end], eos_suffix], dtype=ID_TYPE)
            for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
                piece = ids[start : start + max_tokens]
                yield document_id, piece_index, start, len(piece), piece.tobytes()

    def encode_batch(batch: pa.RecordBatch) -> list[tuple]:
        encoder = _get_encoder(definition)
        encoded = (
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        return list(zip(*split_into_pieces(values(batch["doc_id"]), encoded)))

    texts = one_row_per_id(docs).select(doc_id(), text_bytes())
    return map_batches(
        texts,
        encode_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )
