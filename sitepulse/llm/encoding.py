"""Tokenizer files as encoders for whole texts.

A tokenizer file is read where the job is started and sent to the tasks, so
executors need no copy of it. Both libraries cut texts at single spaces, and
a word's tokens do not depend on its neighbours. Each Python worker therefore
keeps the tokens of the words it has met and passes only new words to the
library.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Words kept by one Python worker, about 200 bytes each.
MAX_KNOWN_WORDS = 500_000

# Punctuation that ends words often; behind a letter it is always encoded by itself.
TAIL = ".,!?;:%$&*#"

_ENCODERS: dict[str, object] = {}


class TokenizerFile(NamedTuple):
    """Content of a tokenizer file: ``tokenizers`` JSON or a ``sentencepiece`` model."""

    kind: str
    content: bytes

    @property
    def version(self) -> str:
        """Digest naming this exact tokenizer."""
        return hashlib.sha256(self.kind.encode() + b"\0" + self.content).hexdigest()


def read_tokenizer(path: str) -> TokenizerFile:
    kind = Path(path).suffix
    if kind not in (".json", ".model"):
        raise ValueError(f"unknown kind of tokenizer file: {path}")
    return TokenizerFile(kind, Path(path).read_bytes())


class _KnownWords(dict):
    """Tokens by word; a word is encoded when it is first asked for, so each costs one look-up."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class _JsonEncoder:
    """Token ids by the ``tokenizers`` library, as little-endian unsigned 32-bit integers."""

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokenize = self.tokenizer.model.tokenize
        self.known = _KnownWords(self._word)
        split = self.tokenizer.pre_tokenizer
        # Only a tokenizer that drops white space before it looks for tokens encodes word by word.
        probe = split.pre_tokenize_str("a b") if split is not None else []
        self.by_word = [word for word, _ in probe] == ["a", "b"]
        self.letters = self._letter_forms()
        self.is_plain = re.compile(f"[{''.join(map(chr, self.letters)) or '^\\s\\S'}]+").fullmatch

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _letter_forms(self) -> dict[int, str]:
        """What the tokenizer's model is given for each Latin letter, if it is given words of letters unsplit."""
        if not self.by_word or self.tokenizer.normalizer is None:
            return {}
        letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
        forms = {ord(c): pieces[0] for c in letters if len(pieces := self._pieces(c)) == 1}
        every = "".join(map(chr, forms))
        return forms if self._pieces(every) == [every.translate(forms)] else {}

    def _library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word(self, word: str) -> bytes:
        """A new word's tokens. Letters need no normalising or splitting, which take most of the library's time."""
        stem = word.rstrip(TAIL)
        if not self.is_plain(stem):
            return self._library([word])[0]
        if stem != word:
            return self.known[stem] + self.known[word[len(stem) :]]
        return array("I", [token.id for token in self.tokenize(stem.translate(self.letters))]).tobytes()

    def ids(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._library(texts)
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        known = self.known.__getitem__
        return [b"".join(map(known, text.replace("\n", " ").split(" "))) for text in texts]

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.ids(texts)]


class _PieceEncoder:
    """Token counts by the ``sentencepiece`` library."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self.model.vocab_size()
        self.known: dict[str, int] = {}
        pieces = (self.model.id_to_piece(i) for i in range(self.vocabulary_size))
        # A piece with a space mark behind another character could join two words.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self._library([" a"]) != self._library(["a"])

    def _library(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def counts(self, texts: list[str]) -> list[int]:
        # The library takes the space mark itself for a space.
        words = [t.split(" ") if self.by_word and "▁" not in t else [t] for t in texts]
        # Runs of spaces, and spaces at either end, have tokens of their own.
        words = [[t] if "" in row else row for t, row in zip(texts, words, strict=True)]
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        single = {row[0]: n for row, n in self._whole(words)}
        new = list({w for row in words if len(row) > 1 for w in row if w not in self.known})
        self.known.update(zip(new, self._library(new), strict=True))
        known = self.known.__getitem__
        return [sum(map(known, row)) if len(row) > 1 else single[row[0]] for row in words]

    def _whole(self, words: list[list[str]]) -> zip:
        alone = [row for row in words if len(row) == 1]
        return zip(alone, self._library([row[0] for row in alone]), strict=True)


def encoder(tokenizer: TokenizerFile):
    """The encoder of a tokenizer file, made once per Python worker."""
    version = tokenizer.version
    if version not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[version] = (_JsonEncoder if tokenizer.kind == ".json" else _PieceEncoder)(tokenizer.content)
    return _ENCODERS[version]
