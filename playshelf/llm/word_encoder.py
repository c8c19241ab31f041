"""Encode batches of text as token ids, using a per-task cache to tokenize each word once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playshelf.llm.arrays import Ragged, to_ragged_bytes, iter_slices

# A task clears its cache of words and token ids once it exceeds this size.
WORD_CACHE_BYTES = 32 * 2**20
# Bytes of words per tokenizer call, and a rare single-token word used to delimit them.
ENCODE_BATCH_SIZE = 2**12
SEPARATOR = " ^ "
# 1 for a letter and 2 for punctuation, which is split off so that "end." reuses the cached "end".
KIND_OF_BYTE = bytes(bytes([n]).isalpha() + 2 * (n in b"!,.:;?") for n in range(256))
PROBE_TEXT = " It's  a\tprobe,\n\n12 é\r\x0b\x0cok... e.g. a.b! c: d; e?! "


class WordEncoder:
    """Tokenizes word by word only if a probe confirms the ids match whole-text tokenization."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so tokenizer threads would only contend with each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(SEPARATOR)
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [PROBE_TEXT, *(token.content for token in added_tokens)]
        self._may_split = len(self._separator) == 1 and (
            self._by_word(pa.array(probes)) == self._one_by_one(probes)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value as little-endian uint32."""
        return (
            self._by_word(texts)
            if self._may_split
            else self._one_by_one(texts.to_pylist())
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if self._known.nbytes > WORD_CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        cache_idx = np.array(
            pc.index_in(words.dictionary, self._known["word"]).fill_null(-1)
        )
        if len(new_words := words.dictionary.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_words))
            batches = iter_slices(to_ragged_bytes(new_words).offsets, ENCODE_BATCH_SIZE)
            new_ids = pa.concat_arrays(
                [self._together(new_words[batch]) for batch in batches]
            )
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        ids = self._known["ids"].chunk(0).take(cache_idx).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode the words in one call, or individually if any contains the separator token."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = self._ids(SEPARATOR.join([*word_list, ""]))
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(word_list):
            return self._one_by_one(word_list)
        return Ragged(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        ).to_binary()

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    raw = to_ragged_bytes(texts)
    byte_classes = np.frombuffer(raw.values.tobytes().translate(KIND_OF_BYTE), np.uint8)
    punctuation_idx = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    offsets = raw.offsets + np.searchsorted(punctuation_idx, raw.offsets)
    return (
        Ragged(np.insert(raw.values, punctuation_idx, ord(" ")), offsets)
        .to_binary()
        .view(pa.string())
    )
