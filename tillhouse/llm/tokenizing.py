"""Encode text with a ``tokenizers`` vocabulary file, caching token ids per distinct word."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import to_binary_array
from tillhouse.llm.words import lengths_to_offsets, concat_ranges

_REMEMBERED_WORDS = 2**19
_WORDS_PER_CALL = 2**10


def vocabulary_path(name: str) -> str:
    """Resolve a vocabulary file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges a letter or punctuation mark with a following space,
    or a letter with a following period or comma. Texts are split at these boundaries, and each
    word's ids are stored in a bounded cache. Other tokenizer types encode whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(map(_is_plain_token, tokenizer.get_added_tokens_decoder().values()))
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, self.id_type)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if not self._by_word:
            encoded = [self._encode(text.decode(errors="replace")) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_points = _find_safe_split_points(data, text_offsets)
        cache_indices = self._look_up(to_binary_array(data, split_points))
        lengths = np.diff(self._offsets)[cache_indices]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words = self._words[:_REMEMBERED_WORDS]
            self._offsets = self._offsets[: _REMEMBERED_WORDS + 1]
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = [self._ids[: self._offsets[-1]]]
        lengths = [np.diff(self._offsets)]
        for start in range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL):
            new_words = dict_encoded.dictionary[
                start : start + _WORDS_PER_CALL
            ].to_pylist()
            new_words = [word.decode(errors="replace") for word in new_words]
            ids.append(self._encode(new_words))
            word_offsets = lengths_to_offsets(
                [len(word.encode()) for word in new_words]
            )
            token_offsets = lengths_to_offsets(self._token_bytes[ids[-1]])
            lengths.append(np.diff(np.searchsorted(token_offsets, word_offsets)))
        self._words, self._ids = dict_encoded.dictionary, np.concatenate(ids)
        self._offsets = lengths_to_offsets(np.concatenate(lengths))
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _encode(self, text_or_words: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text_or_words], is_pretokenized=self._by_word, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


def _is_plain_token(token: AddedToken) -> bool:
    """Check that an added token is ASCII, contains no split delimiter and strips no whitespace."""
    is_split_safe = token.content.isascii() and not set(token.content) & set(" \n.,")
    return is_split_safe and not (token.lstrip or token.rstrip)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_lowercase = (before >= ord("a")) & (before <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    split_mask[1:-1] |= is_lowercase & ((after == ord(".")) | (after == ord(",")))
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
