"""Tokenize texts on the executors, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storypulse.llm.batches import (
    bounds_from_sizes,
    pack_binary_column,
    unpack_binary_column,
)
from storypulse.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 4 * 1024 * 1024
ID_TYPE = "<u4"

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32
_WORDS_PER_CALL = 100

# Matches a word of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{0530}-\x{10FFFF}]+$"

_UNSURE, _BLANK, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(5)


def _classify_byte(value: int) -> int:
    """Classify a UTF-8 character by its leading byte."""
    byte = bytes([value])
    if byte.isspace():
        return _BLANK
    if 0x21 <= value <= 0x7E:
        return _ALPHANUMERIC if byte.isalnum() else _PUNCTUATION
    # Non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
    return _OTHER_VISIBLE if 0xC3 <= value <= 0xE0 or value >= 0xE4 else _UNSURE


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Its size is independent of the corpus.

    As in the library, a special token that appears literally in a text is encoded as its own id. With
    ``escape_special`` it is encoded as ordinary text, so a document cannot inject an end-of-document token.
    """

    definition: Broadcast
    largest_id: int
    escape_special: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        location: str | None = None,
        escape_special: bool = False,
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer file. Defaults to ``DEFAULT_VOCABULARY`` in the local ``TOKENIZER_DIR``."""
        location = (
            location
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        definition = files.read_file(spark, location, "the tokenizer").decode()
        largest_id = max(
            _load_tokenizer(definition, escape_special).get_vocab().values()
        )
        return cls(spark.sparkContext.broadcast(definition), largest_id, escape_special)

    def narrow_type(self, end_id: int) -> str:
        """Return the narrowest dtype, uint16 or uint32, that fits every token id."""
        return "<u2" if max(self.largest_id, end_id) < 1 << 16 else ID_TYPE

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flat token ids and the text boundaries."""
        ids, bounds = _get_encoder(self.definition.value, self.escape_special).encode(
            texts
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _load_tokenizer(definition: str, escape_special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = escape_special
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), bounds_from_sizes(
        [len(ids) for ids in encoded]
    )


class _Encoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, definition: str, escape_special: bool):
        self.tokenizer = _load_tokenizer(definition, escape_special)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_texts(self.tokenizer, texts.to_pylist())


class _ChunkEncoder(_Encoder):
    """Caching encoder for byte-level BPE. Matches :class:`_Encoder`, but tokenizes a repeated word only once.

    Texts are split into chunks at guaranteed token boundaries, and the ids of each chunk are cached across calls.
    When the cache is full, its newer half is evicted, since that half holds the rarer chunks.
    An added token can span these boundaries, so the rare text that contains one is treated as a single chunk.
    """

    def __init__(self, definition: str, escape_special: bool):
        super().__init__(definition, escape_special)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_token = "|".join(
            rf"\Q{token.content}\E" for token in added_tokens if not escape_special
        )
        self.merger = _load_tokenizer(definition, escape_special)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        (self.line_feed,), _ = _encode_texts(self.merger, ["\n"])
        self.remembered: dict[bytes, bytes] = {}

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of each chunk. Plain words need no splitting and are batched, joined by newlines."""
        chunks = chunks.cast(pa.string())
        is_plain_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_batches = batched(
            chunks.filter(is_plain_word).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids, _ = _encode_texts(
            self.merger, ("\n".join(words) + "\n" for words in word_batches)
        )
        word_ends = np.flatnonzero(ids == self.line_feed)
        word_ids = pack_binary_column(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        other_ids = pack_binary_column(*super().encode(chunks.filter(~is_plain_word)))
        return pa.concat_arrays([word_ids, other_ids]).take(
            np.argsort(np.argsort(~is_plain_word, kind="stable"))
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks, tokenizing only the cache misses."""
        keys = chunks.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self.remembered.get, keys), object, len(keys))
        misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[misses] = self._tokenize(chunks.take(misses)).to_numpy(
            zero_copy_only=False
        )
        if len(self.remembered) > _REMEMBERED_CHUNKS:
            self.remembered = dict(
                islice(self.remembered.items(), _REMEMBERED_CHUNKS // 2)
            )
        cacheable = misses[
            pc.binary_length(chunks).to_numpy()[misses] <= _MAX_CACHED_CHUNK_LENGTH
        ]
        self.remembered.update(zip(keys[cacheable], packed_ids[cacheable]))
        return pa.array(packed_ids, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_bounds = unpack_binary_column(texts, "u1")
        chunk_bounds = _find_chunk_boundaries(content, text_bounds)
        if (
            self.added_token
            and (
                has_added_token := pc.match_substring_regex(texts, self.added_token)
            ).true_count
        ):
            in_unsplittable_text = np.append(has_added_token, False)[
                np.searchsorted(text_bounds, chunk_bounds, side="right") - 1
            ]
            chunk_bounds = np.union1d(chunk_bounds[~in_unsplittable_text], text_bounds)
        encoded_chunks = pack_binary_column(content, chunk_bounds).dictionary_encode()
        ids, id_bounds = unpack_binary_column(
            self._look_up(encoded_chunks.dictionary).take(encoded_chunks.indices),
            ID_TYPE,
        )
        return ids, id_bounds[np.searchsorted(chunk_bounds, text_bounds)]


def _find_chunk_boundaries(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which a byte-level tokenizer is guaranteed to start a new token.

    These are: the start of each text, before the last whitespace preceding a visible character, also after that
    whitespace unless it is a space, and between an ASCII letter or digit and ASCII punctuation.
    """
    byte_classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_bounds] = True
    is_last_whitespace = (
        (byte_classes[:-1] == _BLANK) & (byte_classes[1:] > _BLANK) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & (content[:-1] != ord(" ")) | (
        byte_classes[:-1] == _ALPHANUMERIC
    ) & (byte_classes[1:] == _PUNCTUATION)
    return np.flatnonzero(is_boundary)


def _is_byte_level(config: dict) -> bool:
    """Return whether the config is a plain byte-level BPE tokenizer, where each token character maps to one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        [pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, escape_special: bool) -> _Encoder:
    """Return this Python worker's cached encoder. Library threading is off by default, as Spark provides parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (_ChunkEncoder if _is_byte_level(json.loads(definition)) else _Encoder)(
        definition, escape_special
    )
