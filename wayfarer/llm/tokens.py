"""Token ids of whole texts under a byte-level BPE tokenizer, for use inside Spark tasks."""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from functools import lru_cache

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose token ids a task remembers.
REMEMBERED = 400_000
ID_BYTES = 4


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, remembering the ids of words.

    Byte-level BPE never merges across the start of a word with its leading space, so texts are
    encoded word by word. Texts with white space that this rule doesn't split alike are encoded whole,
    as are those that spell out a special token. Such a token keeps its own id, or counts as the plain
    text that it is with ``plain``.
    """

    def __init__(self, path: str, ranks_path: str, plain: bool = False):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._irregular = re.compile("|".join([r"\s \s|\s \Z", *special])).search
        with open(ranks_path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.word_ids = Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def words(self, text: str) -> list[str] | None:
        """The words that can be encoded apart, all but the first with a space before them; None if the text must stay whole."""
        return None if self._irregular(text) else text.split(" ")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, known: dict[str, bytes], words: set[str], space: str) -> None:
        for word in words.difference(known):
            known[word] = array("I", self.word_ids(space + word)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.first) + len(self.later) > REMEMBERED:
            self.first, self.later = {}, {}
        split = list(map(self.words, texts))
        self._learn(self.first, {w[0] for w in split if w}, "")
        self._learn(self.later, set().union(*(w[1:] for w in split if w)), " ")
        later = self.later.__getitem__
        return [b"".join((self.first[w[0]], *map(later, w[1:]))) if w else self._whole(t) for t, w in zip(texts, split)]


@lru_cache(maxsize=2)
def encoder(path: str, ranks_path: str, plain: bool = False) -> Encoder:
    """One encoder per Python worker: tasks that follow each other know the same words."""
    return Encoder(path, ranks_path, plain)
