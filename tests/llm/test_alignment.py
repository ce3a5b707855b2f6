"""Aligned tokenizers against a plain walk over the bytes of each token."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skillscope.llm import alignment, encoders

# Made-up texts, odd ones first.
TEXTS = [None, "", " ", "\n\n a\t", "▁ mark", "<|endoftext|> </s> <0x41>", "日本語 wörd 😀 é", "a\x00b\r\n", "x" * 900,
         "The tokenizers disagree about unbelievable words.", "The tokenizers disagree about unbelievable words."]


def token_bytes(tokenizer, piece):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable}
    table |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = lambda i: bytes(table[c] for c in tokenizer.id_to_token(i))
    b = lambda i: bytes([int(piece.id_to_piece(i)[3:-1], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()
    return a, b


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    piece = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a, bytes_b = token_bytes(tokenizer, piece)
    rows, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = piece.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            rows.append(([], [], [], []))
            continue
        spans = []
        for ids, size in ((a, bytes_a), (b, bytes_b)):
            ends = np.cumsum([len(size(i)) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            inside = [",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s < end) for ids, own in zip((a, b), spans)]
            groups.append("|".join(inside))
            start = end
        rows.append((a, b, groups, links))
        counts.update(links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
             sum(counts[p] for p in links), ";".join(groups)) for a, b, groups, links in rows]


@pytest.mark.parametrize("chunk", [alignment.CHUNK_CHARS, 64])
def test_documents_match_a_plain_walk(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20 * chunk)
    monkeypatch.setattr(alignment, "ROW_CHARS", 4 * chunk)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("abcdefgh  .,\néü") for _ in range(rng.randrange(400))) for _ in range(40)]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, block string").repartition(3)
    expected = plain_alignment(texts)
    found = {r["doc_id"]: r for r in alignment.align_tokenizers(docs).collect()}
    for i, row in enumerate(expected):
        assert tuple(found[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == row
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0


def test_pointers_end_at_the_next_common_cut():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 5, 300)
    cut = lambda: np.diff(np.unique(np.r_[0, rng.choice(np.arange(1, sizes.sum()), 200, replace=False), sizes.sum()]))
    a_bytes, b_bytes = cut(), cut()
    last_a, last_b = alignment.last_tokens(np.cumsum(a_bytes), np.cumsum(b_bytes))
    common = np.intersect1d(np.cumsum(a_bytes), np.cumsum(b_bytes))
    for last, ends in ((last_a, np.cumsum(a_bytes)), (last_b, np.cumsum(b_bytes))):
        assert (np.cumsum(a_bytes)[last] == common[np.searchsorted(common, ends)]).all()


def test_fast_and_full_encoders_agree():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    encode = encoders.ByteEncoder(path)
    for text in ["a <|endoftext|> b", "\n" * 300_000 + "x", "naïve œuvre", "it's\x1c 12 \x85 a", ""]:
        assert list(encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoders.ByteEncoder(path, plain=True)("<|endoftext|>")) == 7
