"""Text tokenization with a word-level cache, so that repeated words are not tokenized again."""

from __future__ import annotations

import os
import re
import string
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadloom.llm.batches import to_binary_array, flatten_binary

TOKEN_DTYPE = np.dtype("<u4")
# The word cache is cleared once it exceeds this many bytes.
MEMORY_BYTES = 40 << 20

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CHUNKS = 64
_WORDS_PER_CALL = 128
# Sample text used to check that an optimisation does not change the tokenizer's output.
_PROBE_TEXT = "In the end, it's U.S. e.g.,  of the\n\nCafé (a.b) isn't 12, 3.5 ...\tor. Ça va?! \n"

_CASE_FOLD_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\n".encode(), f"{string.ascii_lowercase} ".encode()
)

# Split between adjacent bytes when the first's end flags overlap the second's next-byte flags.
_WORD, _LETTERS = 1, 2
_END_BYTE_FLAGS = bytes(
    (0x20 < c < 0x7F) * _WORD | bytes([c]).isalpha() * _LETTERS for c in range(256)
)
_NEXT_BYTE_FLAGS = bytes(
    (c in b" \n") * _WORD | (c in b".,:;!?") * _LETTERS for c in range(256)
)
# Lead bytes of two-byte UTF-8 characters that are never whitespace.
_VISIBLE_LEAD_BYTE_RANGE = (0xC3, 0xDF)
# Lowercase letters whose bytes map to themselves in a byte-level vocabulary.
_PLAIN_WORD = re.compile(rb" ((?:[a-z]++|\xc3[\xa1-\xac\xae-\xb6\xb8-\xbf])++)")


class WordwiseEncoder:
    """Produces the same token ids as the wrapped tokenizer, several times faster on prose.

    There are three optimisations: splitting text before whitespace and before punctuation that
    follows a letter; normalising case and newlines; and passing plain words directly to the
    tokenizer's model. They are enabled only if the output for a probe text is unchanged.
    """

    def __init__(self, definition: str):
        """Build the encoder from ``definition``, the contents of a ``tokenizers`` JSON file."""
        # A task has one core; the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [
            token.content.encode().translate(_CASE_FOLD_TABLE) for token in added_tokens
        ]
        can_bypass = not any(
            _PLAIN_WORD.fullmatch(b" " + s.strip()) for s in self._specials
        )
        for opt_level in reversed(range(3 + can_bypass)):
            self._cuts, self._folds, self._bypasses = (opt_level > i for i in range(3))
            self._known = _WORD_CACHE_SCHEMA.empty_table()
            if (
                self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
                == self._packed_ids([_PROBE_TEXT])[0]
            ):
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text start offsets, ending with the total."""
        data, text_offsets = flatten_binary(texts)
        text = data.tobytes()
        # Special tokens are matched before case folding, so skip folding if any could be present.
        if self._folds and not any(
            map((folded := text.translate(_CASE_FOLD_TABLE)).count, self._specials)
        ):
            text, data = folded, np.frombuffer(folded, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts:
            end_flags, next_flags = (
                np.frombuffer(text.translate(t), np.uint8)
                for t in (_END_BYTE_FLAGS, _NEXT_BYTE_FLAGS)
            )
            is_boundary[1:-1] = end_flags[:-1] & next_flags[1:]
            is_boundary[2:-1] |= (
                data[:-2] == data[:-2].clip(*_VISIBLE_LEAD_BYTE_RANGE)
            ) & (next_flags[2:] == _WORD)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing and caching any misses.

        Hash tables are built only from the requested words, never from the whole cache.
        """
        if self._known.nbytes > MEMORY_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.table(
            [misses, self._look_up(misses.to_pylist())], schema=_WORD_CACHE_SCHEMA
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        entries = pa.concat_tables([hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        packed_ids = [b""] * len(words)
        fallback_indices = []
        for i, word in enumerate(words):
            if plain_match := self._bypasses and _PLAIN_WORD.fullmatch(word):
                ids = [token.id for token in tokenize(plain_match[1].decode("latin-1"))]
                packed_ids[i] = array("I", ids).tobytes()
            else:
                fallback_indices.append(i)
        for batch_indices in batched(fallback_indices, _WORDS_PER_CALL):
            texts = [words[i].decode(errors="replace") for i in batch_indices]
            for i, ids in zip(batch_indices, self._packed_ids(texts)):
                packed_ids[i] = ids
        return packed_ids

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
