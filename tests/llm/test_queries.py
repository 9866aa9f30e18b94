"""The corpus queries over whole stored tables, each against what its result has to be."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.test_documents import expected_measures
from tests.llm.test_near_duplicates import brute_force
from wharf.llm import queries

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder) -> dict:
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def word_ids(documents) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for i, r in documents.items()}


def by_id(frame, documents) -> dict:
    rows = frame.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    return {r["doc_id"]: r for r in rows}


def part(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_byte_bpe(spark, folder, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, r in by_id(queries.byte_bpe_digests(spark, folder), documents).items():
        text = documents[i]["text"] or ""
        ids = encoding.encode_ordinary(text)
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, folder, documents, word_ids):
    for i, r in by_id(queries.document_token_counts(spark, folder), documents).items():
        n = len(word_ids[i])
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((documents[i]["text"] or "").encode()), n, n > 2048)


def test_packing(spark, folder, word_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == word_ids.keys()
    for i, own in pieces.items():
        ids = word_ids[i] + [1]
        own.sort(key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in own] == [(n, s, min(4096, len(ids) - s)) for n, s in enumerate(range(0, len(ids), 4096))]
        for r in own:
            part_ids = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part_ids)}I", *part_ids))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 4096
    least = -(-sum(len(ids) + 1 for ids in word_ids.values()) // 4096)
    assert len(sequences) <= least * 1.02 + 1


def test_toxicity(spark, folder, documents):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = by_id(queries.document_toxicity(spark, folder), documents)
    for i, r in found.items():
        assert r["held_out"] == (part(i, 5) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    held = [found[i]["predicted"] == t for i, t in labels.items() if i in found and found[i]["held_out"] and t is not None]
    assert sum(held) >= 0.9 * len(held)


def test_language(spark, folder, documents):
    found = by_id(queries.document_languages(spark, folder), documents)
    learned = {r["lang"] for i, r in documents.items() if part(i, 3) != 1 and r["lang"] is not None}
    for i, r in found.items():
        letters = any(c.isalpha() for c in documents[i]["text"] or "")
        assert r["held_out"] == (part(i, 3) == 1) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in learned if letters else r["lang_pred"] == "und"
    held = [r["lang_pred"] == documents[i]["lang"] for i, r in found.items() if r["held_out"] and documents[i]["lang"] and r["lang_pred"] != "und"]
    assert sum(held) >= 0.9 * len(held)


def test_sharding(spark, folder, documents):
    slots, sizes = defaultdict(list), Counter()
    for i, r in by_id(queries.document_shards(spark, folder), documents).items():
        data = (documents[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((r["text"] or "").encode()) + 16 for r in documents.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 40 * 1.05 + longest


def test_quality(spark, folder, documents):
    found = by_id(queries.document_quality(spark, folder), documents)
    for i, r in found.items():
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected_measures(documents[i]["text"])
        assert not (r["kept"] and r["base_failed"])
    assert sum(r["kept"] for r in found.values()) > 0.6 * len(found)


def test_near_duplicates(spark, folder, documents):
    found = by_id(queries.near_duplicate_classes(spark, folder), documents)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == brute_force({i: r["text"] for i, r in documents.items()}, 4, 85)


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def test_licenses(spark, folder, documents):
    for i, r in by_id(queries.document_licenses(spark, folder), documents).items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), documents[i]["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        labels = {label for _, label in places}
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted(labels))
        own = [label for label in r["labels"].split(",") if label]
        assert own == sorted(set(own)) and labels <= set(own) and 0 <= r["score"] <= 1


def test_nearest_vectors(spark, folder):
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        values = [x for x in r if isinstance(x, list)]
        if values and None not in values[0] and np.isfinite(values[0]).all() and np.any(values[0]):
            vectors.setdefault(r["vec_id"], np.array(values[0], float))
    ids = np.array(sorted(vectors))
    table = np.stack([vectors[i] for i in ids.tolist()])
    found = defaultdict(dict)
    for r in queries.nearest_vectors(spark, folder).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == [i for i in ids.tolist() if i % 20 == 0]
    hits = 0
    for q, own in found.items():
        scores = table @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)).tolist() if ids[i] != q][:20]
        assert sorted(own) == list(range(1, len(order) + 1))
        hits += len({v for v, _ in own.values()} & set(ids[order].tolist()))
        for v, s in own.values():
            assert v != q and s == pytest.approx(float(vectors[v] @ vectors[q]), abs=1e-9)
    assert hits >= 0.9 * 20 * len(found)
