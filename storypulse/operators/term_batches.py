"""Tokenisation and term encoding for a single Arrow batch of documents.

A corpus has about as many bigrams as words, and building a string for each costs more than all later processing.
Tasks instead receive each document's content words as one string (``wording``) and encode its bigrams as integers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storypulse.functions.terms import MIN_TOKEN_LENGTH

# The lowest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def index_in(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def extract_content_text(
    texts: pa.Array, word_char_mask: np.ndarray, stop_words: pa.Array
) -> pa.Array:
    """Tokenise lowercase texts, drop stop words and join with spaces. ``word_char_mask`` is indexed by code point."""
    _, offsets, data = pa.concat_arrays([texts]).cast(pa.large_string()).buffers()
    translation_table = bytes(
        byte if byte > 127 or word_char_mask[byte] else ord(" ") for byte in range(256)
    )
    cleaned = np.frombuffer(
        bytearray(data or b"").translate(translation_table), np.uint8
    )
    non_ascii_indices = np.flatnonzero(cleaned > 127)
    code_points = np.frombuffer(
        cleaned[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    cleaned[
        non_ascii_indices[
            ~word_char_mask[code_points].repeat(
                np.searchsorted(_UTF8_LENGTH_BOUNDARIES, code_points, "right")
            )
        ]
    ] = ord(" ")

    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(cleaned))
    )
    encoded = tokens.flatten().dictionary_encode()
    is_content = (pc.utf8_length(encoded.dictionary).to_numpy() >= MIN_TOKEN_LENGTH) & (
        index_in(encoded.dictionary, stop_words) < 0
    )
    content_indices = np.flatnonzero(is_content.take(encoded.indices.to_numpy()))
    words = encoded.dictionary.cast(pa.string()).take(
        encoded.indices.take(content_indices)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(content_indices, tokens.offsets.to_numpy()), words
        ),
        " ",
    )


class CodedTerms(NamedTuple):
    """Dictionary-encoded term occurrences, each stored as a document row index and a term code.

    A code below ``len(words)`` is an index into ``words``. A bigram's code is ``(first + 1) * len(words) + second``.
    """

    rows: np.ndarray
    codes: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, documents: pa.Array) -> "CodedTerms":
        """Encode the unigrams and bigrams of space-separated strings, or the elements of term lists as they are."""
        if pa.types.is_nested(documents.type):
            encoded = documents.flatten().dictionary_encode("encode")
            lengths = documents.value_lengths().fill_null(0)
            rows = np.arange(len(documents)).repeat(lengths.to_numpy())
            return cls(
                rows,
                encoded.indices.to_numpy().astype(np.int64),
                encoded.dictionary.cast(pa.string()),
            )
        rows, codes, words = cls.of(
            pc.split_pattern(pc.if_else(pc.equal(documents, ""), None, documents), " ")
        )
        same_document = rows[1:] == rows[:-1]
        bigram_codes = (codes[:-1] + 1) * len(words) + codes[1:]
        return cls(
            np.append(rows, rows[1:][same_document]),
            np.append(codes, bigram_codes[same_document]),
            words,
        )

    def spelled(self, codes: np.ndarray) -> pa.Array:
        """Decode term codes to strings. ``codes`` must be sorted in ascending order."""
        unigram_codes, bigram_codes = np.split(
            codes, [np.searchsorted(codes, len(self.words))]
        )
        first, second = np.divmod(bigram_codes, len(self.words))
        bigrams = pc.binary_join_element_wise(
            self.words.take(first - 1), self.words.take(second), " "
        )
        return pa.concat_arrays([self.words.take(unigram_codes), bigrams])

    def among(self, vocabulary: pa.Array) -> "CodedTerms":
        """Filter to occurrences of terms in ``vocabulary``, re-encoded as indices into it."""
        term_parts = pc.extract_regex(
            vocabulary, "(?s)^(?P<first>[^ ]*) ?(?P<second>.*)"
        ).flatten()
        first, second = (
            index_in(part, self.words).astype(np.int64) for part in term_parts
        )
        bigram_codes = np.where(
            np.minimum(first, second) < 0, -1, (first + 1) * len(self.words) + second
        )
        unigram_codes = index_in(vocabulary, self.words)
        term_indices = index_in(
            self.codes,
            pa.array(np.where(unigram_codes < 0, bigram_codes, unigram_codes)),
        )
        matches = np.flatnonzero(term_indices >= 0)
        return CodedTerms(
            self.rows.take(matches),
            term_indices.take(matches).astype(np.int64),
            vocabulary,
        )
