"""Encoding, decoding, counting and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from wharf.llm import byte_bpe, packing, token_counts
from wharf.llm.batches import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS, RULES = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Random mixes of contractions, blanks, marks and scripts, made up for the test."""
    draw = random.Random(7)
    alphabet = "  \n\t'''srtvemld09٣é中Σİ!.-\x1c　\U0001f600"
    mixed = ["".join(draw.choices(alphabet, k=draw.randint(0, 16))) for _ in range(3000)]
    return [None, "", " ", "a<|endoftext|>b", "we'll 'tis ''s", "ab" * 30_000, "word " * 9_000, *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, length int")


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(RULES)


def test_encoding_equals_tiktoken_and_decodes(documents):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(documents, RANKS), RANKS).collect()}
    for i, text in enumerate(odd_texts()):
        assert rows[i]["token_ids"] == library.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
        assert not text or rows[i]["token_ends"][-1] == len(text.encode())


def test_counts_equal_tokenizer(documents, word_tokenizer):
    rows = {r["doc_id"]: r for r in token_counts.token_counts(documents, RULES).collect()}
    for i, text in enumerate(odd_texts()):
        expected = len(word_tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i]["n_tokens"], rows[i]["n_bytes"], rows[i]["over_limit"]) == (expected, len((text or "").encode()), expected > 2048)


def test_every_kind_of_code_point_counts_as_in_the_tokenizer(word_tokenizer):
    with open(tokenizer_file(RULES), "rb") as file:
        words = token_counts.compiled(file.read())
    points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 997)]
    for form in ("a{0}b!{0}", "x{0}1{0}'s"):
        texts = [form.format(chr(c)) for c in points]
        expected = [len(e.ids) for e in word_tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert token_counts.count_tokens(texts, words).tolist() == expected


def test_compiled_states_can_start_anew(word_tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "COMPILED_STATES", 50)
    with open(RULES, "rb") as file:
        words = token_counts.WordTransducer(file.read())
    for text in ("tokenization of words", "another sentence entirely", "tokenization of words"):
        assert token_counts.count_tokens([text], words).tolist() == [len(word_tokenizer.encode(text, add_special_tokens=False).ids)]


def sequences(rows) -> dict[int, list]:
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        found.setdefault(r["sequence_id"], []).append(r)
    for members in found.values():
        end = 0
        for r in members:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 4096
    return found


def test_packing_holds_every_token_once(documents, word_tokenizer):
    pieces = packing.tokenize(documents, RULES)
    rows = packing.pack(pieces).collect()
    by_document: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == 4096 * r["piece"]
        by_document.setdefault(r["doc_id"], []).append(bytes(r["token_ids"]))
    for i, text in enumerate(odd_texts()):
        ids = [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert zlib.crc32(b"".join(by_document[i])) == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
    assert len(sequences(rows)) == -(-sum(r["length"] for r in rows) // 4096)


def test_common_length_is_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    rows = packing.pack(spark.range(500).selectExpr("id AS doc_id", "0 AS piece", "IF(id < 400, 1500L, id) AS length")).collect()
    assert len(rows) == 500
    assert len(sequences(rows)) == 200


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, piece int, length long")).collect() == []


@pytest.mark.parametrize("capacity", [1, 2, 7, 30])
def test_plan_fits(capacity):
    draw = random.Random(capacity)
    for _ in range(200):
        counts = {n: draw.randint(0, 5) for n in range(1, capacity + 1)}
        used: dict[int, int] = {}
        rows = packing.plan(counts, capacity)
        for row, after in zip(rows, [*rows, (0, 0, 0, 0, 0)][1:], strict=True):
            end = after[1] if after[0] == row[0] else counts[row[0]]
            for nth in range(end - row[1]):
                sequence = row[2] + nth // row[3]
                used[sequence] = used.get(sequence, 0) + row[0]
        assert sum(used.values()) == sum(n * c for n, c in counts.items())
        assert max(used.values(), default=0) <= capacity


def test_vocabulary_folder_is_a_parameter():
    assert tokenizer_file("a.json", "/vocabularies") == os.path.join("/vocabularies", "a.json")
