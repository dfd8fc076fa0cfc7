"""Encoding texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.word_hashes import text_column, text_slices

_SLICE_BYTES = 1 << 21
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# A letter before an ASCII sign or digit.  U+0130 is left out: its small form ends in an accent.
_CUT = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-@\[-`{-~])"
_CUT_TEST = "ab,cd.e(f)g's'h-i\"L1m/né!É_o"

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Token ids of whole texts by the ``tokenizers`` library.

    Tokenizers that drop white space encode a text as the concatenation of its words, so each
    distinct word is encoded once per task and looked up afterwards.  Many of them also
    end a token between a letter and a following sign, and ignore case; then words that differ in
    these only share an entry.  Whether a tokenizer is of these kinds is tested when it is loaded;
    others encode whole texts.  When the word table would hold more than ``max_words`` entries, only
    those of the texts at hand are kept, which bounds its memory and changes no result.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words, self.words = max_words, {}
        whole, parts = self._ids(["a b", " B\t,b\r\n", "a", "b", "B", ",b"]), None
        parts = [whole[2] + whole[3], whole[4] + whole[5]]
        self.by_word = whole[:2] == parts
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.mark = next((t.content for t in added if t.special), None)
        if self.mark:
            self.mark_id = self.tokenizer.token_to_id(self.mark)
            if self._ids([f"a{self.mark}b"])[0] != whole[2] + [self.mark_id] + whole[3]:
                self.mark = None
        splitter, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        known = self.by_word and self.mark and all(t.content.startswith(self.mark[:2]) for t in added)
        self.cuts = bool(known and splitter) and ({m.start(2) for m in re.finditer(_CUT, _CUT_TEST)}
                                                  <= {at[0] for _, at in splitter.pre_tokenize_str(_CUT_TEST)})
        self.ignores_case = bool(known and normalizer) and normalizer.normalize_str(_LETTERS.upper()) == _LETTERS
        # Ids that end a word, in vocabularies that write such tokens differently.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one call where their ends can be told."""
        if self.mark:
            sign = self.mark[:2]
            letters, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
            for i in range(0, len(letters), 200):
                some = letters[i:i + 200]
                ids = np.array(self._ids([" ".join(some)])[0], dtype="<u4")
                stops = np.flatnonzero(self.ends[ids]) + 1
                if len(stops) == len(some):  # every word has at least one end, so each has one
                    self._keep(some, ids, [0, *stops[:-1].tolist()], stops.tolist())
                else:
                    others += some
            plain, single = [w for w in others if sign not in w], [w for w in others if sign in w]
            for i in range(0, len(plain), 500):
                some = plain[i:i + 500]
                ids = np.array(self._ids([self.mark.join(some)])[0], dtype="<u4")
                marks = np.flatnonzero(ids == self.mark_id).tolist()
                self._keep(some, ids, [0, *(m + 1 for m in marks)], [*marks, len(ids)])
            words = single
        for word, ids in zip(words, self._ids(words) if words else []):
            self.words[word] = np.array(ids, dtype="<u4").tobytes()

    def _keep(self, words: list[str], ids: np.ndarray, starts: list[int], stops: list[int]) -> None:
        raw = ids.tobytes()
        self.words.update((w, raw[4 * i:4 * j]) for w, i, j in zip(words, starts, stops))

    def _split(self, texts: pa.Array) -> pa.Array:
        """The words of each text, as lists."""
        shared = texts
        if self.ignores_case:
            shared = pc.ascii_lower(shared)
        if self.cuts:
            shared = pc.replace_substring_regex(shared, _CUT, r"\1 \2")
        if shared is not texts:  # special tokens inside texts stay as they are
            shared = pc.if_else(pc.match_substring(texts, self.mark[:2]), texts, shared)
        return pc.ascii_split_whitespace(shared)

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """uint32 ids of each text; NULL reads as the empty text."""
        texts = text_column(texts)
        if not self.by_word:
            for text in texts:
                yield np.array(self._ids([text.as_py()])[0], dtype="<u4")
            return
        for first, stop in text_slices(texts, _SLICE_BYTES):
            words = self._split(texts[first:stop])
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            found = [*map(self.words.get, distinct)]
            if None in found:
                new = [w for w, ids in zip(distinct, found) if ids is None]
                if len(self.words) + len(new) > self.max_words:
                    self.words = {w: ids for w, ids in zip(distinct, found) if ids is not None}
                self._learn(new)
                found = [*map(self.words.__getitem__, distinct)]
            ids = pa.array(found, pa.large_binary()).take(coded.indices)
            ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy())) // 4
            bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
            data = np.frombuffer(ids.buffers()[2] or b"", "<u4", count=bounds[-1])
            yield from (data[i:j] for i, j in zip(bounds, bounds[1:]))

    def forget_words(self) -> None:
        """Free the word table.

        Tasks end with this: an executor keeps several idle workers, whose tables would add up.
        """
        self.words = {}
        pa.default_memory_pool().release_unused()

    def encode(self, text: str | None) -> np.ndarray:
        """uint32 ids of one text."""
        return next(self.encode_column(pa.array([text], pa.string())))


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
