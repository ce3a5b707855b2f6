"""Token ids of texts by public tokenizer files, and the bytes behind each id."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_BLANK = 10_000
BLANK_RUN = re.compile(rf"\s{{{LONGEST_BLANK}}}")


class ByteEncoder:
    """Token ids by a byte-level BPE file of the ``tokenizers`` library.

    Texts within Latin-1 go through ``tiktoken``, which gives the same ids
    from the same vocabulary several times faster.  All others go through
    ``tokenizers`` itself: its split pattern may know other Unicode versions,
    and very long runs of white space overflow the stack of ``tiktoken``.

    With ``plain`` the names of special tokens inside a text are ordinary
    text; otherwise they become the special token, as the file says.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        self.path, self.plain = path, plain
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.ranks = {bytes(byte_of[c] for c in token): i
                      for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.quick = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def full(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    def _is_quick(self, text: str) -> bool:
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return False
        if not self.plain and any(name in text for name in self.special):
            return False
        return len(text) < LONGEST_BLANK or not BLANK_RUN.search(text)

    def __call__(self, text: str) -> list[int]:
        if self._is_quick(text):
            return self.quick.encode_ordinary(text)
        return self.full.encode(text, add_special_tokens=False).ids

    def bytes_of(self, ids: list[int]) -> bytes:
        """What these tokens stand for; special tokens are not allowed."""
        return self.quick.decode_bytes(ids)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; none for special tokens."""
        table = [b""] * (max(self.ranks.values()) + 1 + len(self.special))
        for token, i in self.ranks.items():
            table[i] = token
        return table


class PieceEncoder:
    """Token ids by a ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id: its piece with spaces for marks, or the byte that it names."""
        model = self.model
        return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
