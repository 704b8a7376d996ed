"""Token ids of texts, with a memory of words already encoded."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from tributary.llm.words import in_groups

#: White space as Unicode defines it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_MARK = r"!-/:-@\[-`{-~"  # ASCII punctuation
_LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ"  # without İ, whose small form ends with a combining dot
_PIECE = re.compile(f"[{_SPACE}]*[{_MARK}]*(?:[0-9{_LETTER}]++(?![^{_MARK}{_SPACE}])|[^{_SPACE}]+)|[{_SPACE}]+")
_WORD = re.compile(f" ?[{_LETTER}]+")
_BATCH = 256
_GROUP = 1 << 18  # characters cut into words at once
_BETWEEN = "%"  # stands between words that are encoded together; it never joins a word


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library.

    A text is cut before white space that follows a visible character, and between a letter or digit and
    the punctuation after it. Each different piece is encoded once while it is remembered. This gives the
    ids of the whole text for tokenizers that split words there, as byte-level and word-end BPE do.
    Texts that spell a special token are encoded whole.

    When ``memory`` pieces are known they become the older ones, and those met again move on from there,
    so frequent words are never encoded anew. A piece takes about 140 bytes, and up to twice ``memory`` are kept.
    """

    def __init__(self, definition: str, memory: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _remember(self, pieces: set[str]) -> None:
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > self.memory:
            self.known, self.older, new = {}, self.known, pieces
        self.known |= {piece: self.older[piece] for piece in new if piece in self.older}
        new = new.difference(self.older)
        words = [piece for piece in new if _WORD.fullmatch(piece)] if len(self.between) == 1 else []
        for i in range(0, len(words), _BATCH):
            part = words[i : i + _BATCH]
            (got,) = self.tokenizer.encode_batch_fast([_BETWEEN.join(part)], add_special_tokens=False)
            ids = np.array(got.ids, self.type)
            cuts = (np.flatnonzero(ids == self.between[0]) * ids.itemsize).tolist()
            data = ids.tobytes()
            begins = [0, *(c + ids.itemsize for c in cuts)]
            self.known |= {piece: data[a:b] for piece, a, b in zip(part, begins, [*cuts, len(data)], strict=True)}
        others = list(new.difference(words))
        for i in range(0, len(others), _BATCH):
            part = others[i : i + _BATCH]
            for piece, got in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[piece] = np.array(got.ids, self.type).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null counts as empty."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text; null counts as empty."""
        texts = [t or "" for t in texts]
        for some in in_groups(map(len, texts), _GROUP):
            lowered = map(str.lower, texts[some])  # a tokenizer can ignore case
            whole = [any(token in text for token in self.special) for text in lowered]
            cut = [[] if w else _PIECE.findall(t) for t, w in zip(texts[some], whole, strict=True)]
            self._remember(set().union(*cut))
            for text, pieces, w in zip(texts[some], cut, whole, strict=True):
                if w:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type)
                else:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), self.type)

    def documents(self, texts: Iterable[str | None], end_id: int) -> Iterable[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        end = np.array([end_id], self.type)
        return (np.concatenate([ids, end]) for ids in self.encode_all(texts))


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str, memory: int = 500_000) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words that earlier ones encoded."""
    return Encoder(definition, memory)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR.

    It is read where the job is started and sent to the tasks, which need no access to the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
