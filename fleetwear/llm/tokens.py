"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwear.llm.text import Words, slice_batch

ID_BYTES = 4

_SLICE_BYTES = 4 * 2**20
_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000
# Words that are safe to lowercase: their capitals cannot be part of an accented letter or a special token.
_SIMPLE_CAPITALISATION_PATTERN = "^([A-Z][a-z][^A-Z]*|[A-Z]+[.,!?]*)$"
_PROBE_TEXT = " The tokenizer's  WordCache,\tÜber 12.5%!\n\nWORKS... or Not? "


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when tokenization is context-independent.

    This applies to tokenizers that discard whitespace, ignore case and split on punctuation, and makes
    them several times faster. Other tokenizers are detected with a probe text and encode whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian 32-bit integers, without adding special tokens."""
        return (
            self._by_word(texts)
            if self._is_wordwise
            else _encode(self._tokenizer, texts)
        ).to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        return self._by_word(probe) == _encode(self._tokenizer, probe)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode word by word, lowercasing and splitting off trailing punctuation so variants share a cache entry."""
        words = Words.of(texts)
        can_lowercase = pc.match_substring_regex(
            words.distinct, _SIMPLE_CAPITALISATION_PATTERN
        )
        lowercased = pc.if_else(
            can_lowercase, pc.ascii_lower(words.distinct), words.distinct
        )
        parts = Words.of(
            pc.replace_substring_regex(lowercased, "([a-z])([.,!?])", r"\1 \2")
        )
        return _concat_token_ids(
            words,
            _concat_token_ids(
                parts, self._look_up(parts.distinct.cast(pa.large_string()))
            ),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache never evicts: it keeps the first words it sees, which tend to be the most frequent.
        """
        cache_indices = pc.index_in(words, self._known_words)
        is_miss = cache_indices.is_null()
        is_lower_alpha = pc.match_substring_regex(words, "^[a-z]+$")
        ids = self._known_ids.take(cache_indices)
        # Words containing only a-z can skip normalization and pre-tokenization, which take half of the time.
        for tokenizer, eligible in (
            (Tokenizer(self._tokenizer.model), is_lower_alpha),
            (self._tokenizer, pc.invert(is_lower_alpha)),
        ):
            mask = pc.and_(is_miss, eligible)
            ids = pc.replace_with_mask(
                ids, mask, _encode(tokenizer, words.filter(mask))
            )
        if len(self._known_words) < _CACHED_WORDS:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.filter(is_miss)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.filter(is_miss)])
        return ids


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    packed = []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = (
            texts[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        packed += [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]
    return pa.array(packed, pa.large_binary())


def _concat_token_ids(words: Words, ids_by_word: pa.Array) -> pa.Array:
    """Concatenate the token ids of each text's words, given the ids for each distinct word."""
    ids_by_text = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(words.counts)), ids_by_word.take(words.codes)
    )
    return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``
    and its ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece with only ``end_id``.
    Every input row produces its own pieces, including duplicates and rows with a null id. Only ``doc_id`` and
    ``text`` are read. Empty input returns an empty DataFrame. The tokenizer file is only needed on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    end_token = pack("<I", end_id)
    piece_bytes = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = tokenizer_broadcast.value.setdefault(
            "encoder", CachingEncoder(tokenizer_broadcast.value["definition"])
        )
        for batch in batches:
            for texts, doc_ids in slice_batch(
                batch["text"], batch["doc_id"], size=_SLICE_BYTES
            ):
                rows, piece_indices, pieces = [], [], []
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += end_token
                    for piece_index, (start, stop) in enumerate(
                        pairwise(range(0, len(ids) + piece_bytes, piece_bytes))
                    ):
                        rows.append(row)
                        piece_indices.append(piece_index)
                        pieces.append(ids[start:stop])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(rows),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "ids": pieces,
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {max_tokens} AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )
