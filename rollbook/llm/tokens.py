"""Batch tokenization, with a cache to avoid re-tokenizing repeated words."""

import os
import string
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.arrays import byte_slices
from rollbook.llm.texts import make_byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Target size in bytes of each batch of text passed to an ``Encoder``.
BYTES_PER_ENCODING = 4 << 20

_CACHED_BYTES = 40 << 20
_WORDS_PER_CHUNK = 512


def _table(members: bytes) -> np.ndarray:
    return np.frombuffer(make_byte_class(members), np.bool_)


# Bytes that never start a whitespace character in UTF-8.
_WORD_STARTS = _table(bytes(range(0x21, 0x100)).translate(None, b"\xc2\xe1\xe2\xe3"))
_LETTERS = _table(string.ascii_letters.encode())
_PUNCTUATION = make_byte_class(string.punctuation.encode())


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Tokenizer.from_file(str(path))


class Encoder:
    """Produces the same token ids as the wrapped tokenizer with ``add_special_tokens=False``.

    Special token strings in a text map to their token ids, unless ``special_as_text`` is set.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
    Texts are split at those boundaries, and each word's token ids are cached. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(tokenizer.model, BPE)
            and not tokenizer.model.continuing_subword_prefix
            and not tokenizer.model.end_of_word_suffix
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        active_tokens = [
            token for token in added_tokens if not (token.special and special_as_text)
        ]
        self._added = [token.content.encode() for token in active_tokens]
        self._sizes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(int)
        self._words = self._ids = pa.array([], pa.large_binary())

    def __reduce__(self) -> tuple:
        return Encoder, (
            self._tokenizer.to_str(),
            self._tokenizer.encode_special_tokens,
        )

    def encode(self, column: pa.Array) -> list[bytes]:
        """Return each text's token ids as a buffer of ``ID_TYPE`` values."""
        texts = column.cast(pa.large_binary()).to_pylist()
        if not self._by_word:
            return self._encode_whole(texts)
        # An added token may span word boundaries, so texts containing one are encoded whole.
        needs_fallback = [any(token in text for token in self._added) for text in texts]
        fallback_ids = iter(self._encode_whole(list(compress(texts, needs_fallback))))
        encoded = self._encode_by_word(
            [b"" if fallback else text for text, fallback in zip(texts, needs_fallback)]
        )
        return [
            next(fallback_ids) if fallback else ids
            for ids, fallback in zip(encoded, needs_fallback)
        ]

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(encode([text.decode()])[0].ids, ID_TYPE).tobytes()
            for text in texts
        ]

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        words, text_bounds = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        _, offsets, data = ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[text_bounds].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_indices = pc.index_in(words, self._words)
        misses = words.filter(cache_indices.is_null())
        n_cached = len(self._words)
        chunks = (
            misses[i : i + _WORDS_PER_CHUNK]
            for i in range(0, len(misses), _WORDS_PER_CHUNK)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, chunks)])
        self._words = pa.concat_arrays([self._words, misses])
        new_indices = pa.array(np.arange(n_cached, len(self._words), dtype=np.int32))
        return self._ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, then split the token ids per word using byte lengths."""
        texts = words.cast(pa.large_string()).to_pylist()
        byte_lengths = pc.binary_length(words)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.searchsorted(
            np.cumsum(self._sizes[ids]), np.cumsum(byte_lengths), "right"
        )
        return byte_slices(ids, np.append(0, ends) * ID_TYPE.itemsize)


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the offsets that delimit each text."""
    raw = b"".join(texts)
    data = np.frombuffer(raw, np.uint8)
    starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[starts] = True
    whitespace = [
        np.flatnonzero((data == ord(char)) & ~is_boundary[1:]) for char in " \n"
    ]
    spaces, newlines = (
        indices[_WORD_STARTS[data[indices + 1]]] for indices in whitespace
    )
    punctuation = np.flatnonzero(np.frombuffer(raw.translate(_PUNCTUATION), np.bool_))
    for positions in (
        spaces,
        newlines,
        newlines + 1,
        punctuation[_LETTERS[data[punctuation - 1]]],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    return byte_slices(raw, boundaries), np.searchsorted(boundaries, starts)
