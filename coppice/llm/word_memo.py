"""Cache token ids by word to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.arrays import to_binary_array, to_list_array
from coppice.llm.text import Texts

# Limits on the text size per lookup and the number of cached words. Together they need about 200 MB.
MAX_CACHE_BYTES = 6 << 20
MAX_CACHE_WORDS = 1_000_000
WORDS_PER_CALL = 200

# ASCII punctuation, excluding the apostrophe (used in contractions) and characters used in special token names.
PUNCTUATION = b'!"#$%&()*+,.:;=?@'

TOKEN_LIST_TYPE = pa.list_(pa.int32())


class WordTokenCache:
    """Tokenizes texts by concatenating cached per-word token ids from ``encode_words``.

    A word includes its leading whitespace. The result is exact for any tokenizer that always splits where ASCII
    whitespace follows another kind of character, or ``PUNCTUATION`` follows a letter. Invalid UTF-8 is decoded as
    U+FFFD. The cache keeps the first ``MAX_CACHE_WORDS`` distinct words, which include all the frequent ones.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self.encode_words = encode_words
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], TOKEN_LIST_TYPE)

    def encode(self, texts: Texts) -> pa.Array:
        """Return a list of token ids for each text."""
        boundaries = _find_word_boundaries(texts)
        words = pc.dictionary_encode(to_binary_array(texts.data, boundaries))
        # Look up cached words in the batch dictionary, rather than the reverse, to keep the hash table small.
        batch_indices = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        id_chunks = [self.ids]
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        for start in range(0, len(new_words), WORDS_PER_CALL):
            word_chunk = new_words[start : start + WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                self.encode_words(
                    [word.decode(errors="replace") for word in word_chunk]
                )
            )
        ids = pa.concat_arrays(id_chunks)
        self.words, self.ids = (
            pa.concat_arrays([self.words, new_words])[:MAX_CACHE_WORDS],
            ids[:MAX_CACHE_WORDS],
        )
        ids_by_word = ids.take(cache_indices).take(words.indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    data = texts.data
    delimiter_table = bytes(byte in b" \n" + PUNCTUATION for byte in range(256))
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(delimiter_table), bool)
        )
        + 2
    )
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    # Letters here are a-z and U+00DF to U+00F6. It is safe not to split after any other non-ASCII character.
    after_letter = (ord("a") <= prev) & (prev <= ord("z")) | (prev2 == 0xC3) & (
        0x9F <= prev
    ) & (prev <= 0xB6)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = after_letter | (data[candidates] <= ord(" ")) & (
        ord(" ") < prev
    ) & (prev < 0x80)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
