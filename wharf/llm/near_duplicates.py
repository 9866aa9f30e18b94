"""Classes of texts whose word n-gram sets overlap, by a blocked sparse matrix product.

Documents are rows and n-grams columns of a 0/1 matrix; its product with itself counts the
n-grams that two documents share.  Multiplying everything would cost the square of the
corpus, so rows are first brought together where a link is possible at all:

1. Two sets of similarity ``t`` differ in at most ``(1 - t) / (1 + t)`` of their joint
   size.  Cut the range of hash values into more parts than that, and one part must hold
   the same n-grams in both sets.  Each document emits a signature for each part, for the
   sizes it can be linked with.
2. Small parts of a passage that many texts quote are equal in texts that differ otherwise.
   So documents with a signature in common are compared by sketches: a bit for each range of
   hash values says whether it holds an odd number of n-grams.  Sets differ in at least as
   many n-grams as their sketches differ in bits, which discards nearly all other pairs.
   Those that remain connect documents to candidate groups.  Signatures that a large share of
   all documents hold connect them without sketches, so they do not gather in one task.
3. Small groups share a block; a large one is spread over the pairs of its sub-blocks.  So a
   block is bounded and no pair of documents becomes a row.
4. In each block the product accumulates overlap counts, and pairs below the bound that
   their sizes set are discarded.  What is left are links, kept as a spanning forest.

No link is lost: steps 1 and 2 are exact, and hashes have 64 bits.  Equal sets are compared
once.
Null texts and texts without words have an empty set and are linked with nothing.  Rows
that repeat a ``doc_id`` belong to one class.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import map_texts, portions
from wharf.llm.membership import parted
from wharf.operators.identity import components
from wharf.plans.workspace import materialize

#: N-grams in a block; a longer document is a block of its own.
BLOCK_GRAMS = 400_000
#: Signatures that a task holds to bring together those that many of its documents share.
HELD_SIGNATURES = 2_000_000
CROWD = 1000
#: Documents of one signature that sketches compare; more are connected as they are.
COMPARED = 50_000
#: Rows of a task that compares sketches.
TASK_ROWS = 50_000
#: Longest sketch, in bits as a power of two.
LONGEST_SKETCH = 15

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    both = np.empty((2, length), np.uint64)
    both[0], both[1] = _BASE, pow(int(_BASE), -1, 1 << 64)
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


def gram_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct n-grams of lower-case words, as sorted 64-bit hashes.

    Words are what ASCII blanks separate; only A-Z change case.  A text with fewer words
    is one n-gram.
    """
    encoded = [(t or "").encode("utf-8").lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(blank)) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << int(len(data)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(mixed(data + _STEP) * up[: len(data)]))
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    stops = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded])).tolist()
    whole = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        whole[: len(hashes) - i] = whole[: len(hashes) - i] * _STEP + hashes[i:]
    whole = mixed(whole)
    sets = []
    for start, stop in zip([0, *stops[:-1]], stops, strict=True):
        if stop - start >= words:
            sets.append(np.unique(whole[start : stop - words + 1]))
        else:
            sets.append(mixed(np.add.reduceat(hashes[start:stop] * up[1 : stop - start + 1], [0])) if stop > start else hashes[:0])
    return sets


@functools.cache
def size_classes(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """The largest size of each class; linked sets are in the same or in adjacent classes."""
    limits = [0]
    while limits[-1] < largest:
        limits.append((limits[-1] + 1) * 100 // percent)
    return np.array(limits, np.int64)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of the parts of one set; linked sets have one in common.

    A part without n-grams proves nothing.  There are spare parts for some of them, and a
    set that has more empty parts is cut once more by other hash values.  Of two linked
    sets, the first cut with few enough empty parts in either gives the common signature.
    """
    limits = size_classes(percent)
    own = int(np.searchsorted(limits, len(grams)))
    found = []
    for level in (own, own + 1):
        differing = int(2 * limits[level] * (100 - percent) // (100 + percent))
        least = int(limits[max(level - 2, 0)]) + 1  # the smallest set that can be here
        spare = int(1.5 * differing * math.exp(-least / (differing + 1))) + differing // 64
        parts = differing + 1 + spare
        values, cut = grams, 0
        while True:
            part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            name = part[first] + np.uint64(level << 40) + np.uint64(cut << 52)
            found.append(mixed(np.add.reduceat(values, first) ^ mixed(name)))
            if parts - len(first) <= spare:
                break
            cut += 1
            values = np.sort(mixed(grams + np.uint64(cut)))
    return np.concatenate(found)


def sketch(grams: np.ndarray) -> bytes:
    """Whether each range of hash values holds an odd number of n-grams, in two to four bits for each n-gram."""
    bits = 1 << min(LONGEST_SKETCH, max(6, (2 * len(grams)).bit_length()))
    counts = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1 == 1, bitorder="little").tobytes()


def similar(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each of some sets, the first one that possible links connect it with."""
    words = np.array([len(s) // 8 for s in sketches])
    tables = {w: np.frombuffer(b"".join(s for s in sketches if len(s) == 8 * w), np.uint64).reshape(-1, w) for w in np.unique(words).tolist()}
    places = {w: np.flatnonzero(words == w) for w in tables}
    # Linked sets have sketches of the same length, or one is twice as long and is folded.
    folded = {w: t[:, : w // 2] ^ t[:, w // 2 :] for w, t in tables.items() if w > 1}
    row = np.zeros(len(sizes), np.int64)
    for at in places.values():
        row[at] = np.arange(len(at))
    root = np.full(len(sizes), -1)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start], reached = start, [start]
        while reached:
            i = reached.pop()
            w, k = int(words[i]), row[i]
            for other, table, own in ((w, tables, tables), (w // 2, tables, folded), (2 * w, folded, tables)):
                if other not in places or w not in own:
                    continue
                left = np.flatnonzero(root[places[other]] < 0)
                at = places[other][left]
                differing = np.bitwise_count(table[other][left] ^ own[w][k]).sum(axis=1, dtype=np.int64)
                most = (100 - percent) * (sizes[at] + sizes[i])
                near = at[(np.maximum(differing, np.abs(sizes[at] - sizes[i])) * (100 + percent)) <= most]
                root[near] = start
                reached.extend(near.tolist())
    return root


def crowds(signature: np.ndarray, ids: np.ndarray, most: int = CROWD) -> pa.RecordBatch:
    """Signatures and ids, where those that share a signature with more than ``most`` are connected in pairs.

    The smallest id keeps such a signature.  The others get a new one that they have in common
    with that id, one for all signatures that the two share.  A row without an id marks
    signatures that connect without sketches; a column for that would cost more to shuffle.
    """
    order = np.lexsort((ids, signature))
    signature, ids = signature[order], ids[order]
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(ids)])
    counts = np.diff(np.append(starts, len(ids)))
    crowded = np.repeat(counts > most, counts)
    least = np.repeat(ids[starts], counts)
    first = np.zeros(len(ids), bool)
    first[starts] = True
    pairs = np.stack([least, ids])[:, crowded & (ids != least)]
    pairs = np.unique(pairs, axis=1) if pairs.size else pairs
    name = mixed(mixed(pairs[0].astype(np.uint64)) + pairs[1].astype(np.uint64))
    kept = ~crowded | first
    sure = np.concatenate([signature[crowded & first], name])
    known = pa.array(np.concatenate([ids[kept], *pairs]))
    every = np.concatenate([signature[kept], name, name, sure])
    return pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.concat_arrays([known, pa.nulls(len(sure), known.type)])], names=["signature", "id"])


def signed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature, id``: all documents that can be linked have a signature in common."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def given() -> pa.RecordBatch:
            return crowds(*map(np.concatenate, zip(*held, strict=True)), CROWD)

        for batch in batches:
            for part in portions(batch, "text"):
                found = [signatures(s, percent) if len(s) else s for s in gram_sets(part.column("text").to_pylist(), words)]
                held.append((np.concatenate(found), np.repeat(part.column("id").to_numpy(), [len(f) for f in found])))
                count += len(held[-1][0])
                if count >= HELD_SIGNATURES:
                    yield given()
                    held, count = [], 0
        if held:
            yield given()

    return documents.where("id IS NOT NULL").mapInArrow(sign, "signature long, id long")


def links(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first one of its class within the block."""
    sizes = np.array([len(s) for s in sets])
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows = np.repeat(np.arange(len(sets)), sizes)[order]  # the rows of each column, in order
    begins = np.append(0, np.cumsum(np.bincount(column)))
    ends = np.cumsum(sizes)
    for i in range(len(sets)):
        columns = column[ends[i] - sizes[i] : ends[i]]
        first, count = begins[columns], begins[columns + 1] - begins[columns]
        shared = count > 1
        first, count = first[shared], count[shared]
        at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
        overlap = np.bincount(rows[at], minlength=len(sets))
        near = np.flatnonzero(overlap[:i] * (100 + percent) >= percent * (sizes[i] + sizes[:i]))
        for j in near.tolist():
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(sets))]


def classes(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key (an integer), ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Two texts link if their sets' similarity is at least ``percent`` / 100, from 75 to
    99: below, sets would have more parts than n-grams to tell them apart.
    """
    if not 75 <= percent <= 99:
        raise ValueError("percent must be from 75 to 99")
    chosen = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(texts: list[str | None]) -> dict[str, pa.Array]:
        sets = gram_sets(texts, words)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()), "digest": pa.array(digests, pa.binary()), "sketch": pa.array(map(sketch, sets), pa.binary())}

    sized = materialize(map_texts(chosen, {"id": "id"}, "text", "n_shingles long, digest binary, sketch binary", measure), "sets")
    one = F.min(F.struct(F.col("id").alias("first"), F.col("n_shingles").alias("n"), "sketch"))
    firsts = materialize(sized.where("digest IS NOT NULL").groupBy("digest").agg(one.alias("one")).select("digest", "one.*"), "firsts")
    # Later copies of a set need no signatures: its first document stands for them.
    groups = candidate_groups(signed(parted(chosen, F.col("id"), firsts, F.col("first"))[0], words, percent), firsts, percent)
    members = materialize(groups.join(firsts, groups["id"] == firsts["first"]).select("id", "group", "n"), "members")
    roots = linked(chosen, members, words, percent)
    # One id can stand for several texts, which then all belong together.
    named = sized.join(firsts.select("digest", "first"), "digest", "left").join(roots, F.col("first") == roots["member"], "left")
    return named.select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "first", "id").alias("component_id"))


def candidate_groups(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``id, group`` of every document that possible links connect with another.

    ``sets`` has ``first`` (the id), ``n`` and ``sketch``.
    """
    same = "OVER (PARTITION BY signature)"
    # Near copies share many signatures, mostly all of them: what the ids give together tells equal
    # groups.  It is taken from the plain ids, as a hash of each would be shuffled too.
    holders = signed.selectExpr("id", f"min(id) {same} AS least", f"max(id) {same} AS most", f"bit_xor(id) {same} AS mix", f"count(id) {same} AS n", f"count(*) {same} AS marked")
    shared = holders.where("n > 1 AND id IS NOT NULL").select("id", "least", F.xxhash64("least", "most", "mix", "n").alias("holders"), ((F.col("marked") > F.col("n")) | (F.col("n") > COMPARED)).alias("sure")).distinct()
    shared = materialize(shared, "holders")
    tasks = shared.count() // TASK_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("holders", "ascending"), ("id", "ascending")])
        holders, ids, sizes = (table.column(c).to_numpy() for c in ("holders", "id", "n"))
        sketches = table.column("sketch").to_pylist()
        starts = np.flatnonzero(np.append(True, holders[1:] != holders[:-1])).tolist()
        least = [ids[a:b][similar(sizes[a:b], sketches[a:b], percent)] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        return pa.table({"src": ids, "dst": np.concatenate(least)})

    compared = shared.where("NOT sure").join(sets.select(F.col("first").alias("id"), "n", "sketch"), "id")
    near = compared.groupBy(F.pmod("holders", F.lit(tasks))).applyInArrow(compare, "src long, dst long")
    sure = shared.where("sure").select(F.col("id").alias("src"), F.col("least").alias("dst"))
    edges = materialize(near.unionAll(sure).where("src != dst").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return components(nodes, edges).select(F.col("node").alias("id"), F.col("component").alias("group"))


def linked(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``member, root`` for members of candidate groups that have a link."""
    weights = members.groupBy("group").agg(F.sum("n").alias("weight"), F.count("*").alias("rows")).where("rows > 1")
    small = F.col("weight") <= BLOCK_GRAMS
    total, large = weights.agg(F.sum(F.when(small, F.col("weight"))), F.count(F.when(~small, 1))).first()
    blocks = -(-(total or 0) // BLOCK_GRAMS) or 1
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")), lambda p: F.struct(F.least(p, own).alias("i"), F.greatest(p, own).alias("j")))
    spread = members.join(weights, "group").withColumn("parts", F.ceil(F.col("weight") * 2 / BLOCK_GRAMS))
    placed = spread.select(
        "id",
        F.when(small, F.pmod(F.xxhash64("group"), F.lit(blocks))).otherwise(F.col("group")).alias("block"),
        F.explode(F.when(small, F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(others)).alias("pair"),
    )
    # Members grow with the corpus, so this join is a shuffled one at every size; texts are not
    # sorted, and those of no group stay where they are.
    grouped = parted(documents, F.col("id"), members, F.col("id"))[0]
    rows = placed.select("id", "block", "pair.i", "pair.j").hint("shuffle_hash").join(grouped, "id")

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        sets = [s for batch in table.select(["text"]).to_batches() for part in portions(batch, "text") for s in gram_sets(part.column("text").to_pylist(), words)]
        root = np.array(links(sets, percent))
        return pa.table({"src": ids, "dst": ids[root]})

    found = rows.groupBy("block", "i", "j").applyInArrow(multiply, "src long, dst long").where("src != dst").distinct()
    if large:  # only then do several blocks hold links of one class
        nodes = (found := materialize(found, "links")).select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        found = components(nodes, found).select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return found.select(F.col("src").alias("member"), F.col("dst").alias("root"))


def keep_first(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, the one with the smallest key, with the columns it came with.

    Rows are told apart even if they share a key or have none; null keys come last.
    """
    unclear = documents.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    if not unclear.isEmpty():
        return keep_first_of_numbered(documents, words, percent, key, text)
    found = classes(documents, words, percent, key, text)
    others = materialize(found.where(F.col(key) != F.col("component_id")).select(key), "copies")
    return without(documents, others, key)


def keep_first_of_numbered(documents: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """The same for keys that do not tell rows apart: a copy of the rows is numbered first."""
    row = max(documents.columns, key=len) + "_row"  # longer than all other names, so a new one
    numbered = materialize(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = classes(numbered, words, percent, row, text).select(row, "component_id")
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col(row).alias("row"))
    firsts = found.join(numbered.select(row, key), row).groupBy("component_id").agg(F.min(order)["row"].alias(row))
    kept = materialize(firsts.select(row), "firsts")
    others = materialize(numbered.select(row).join(kept, row, "left_anti"), "copies")
    return without(numbered, others, row).select(documents.columns)


def without(documents: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among ``others``; only rows that may be are shuffled."""
    possible, kept = parted(documents, F.col(key), others, F.col(key))
    return kept.unionAll(possible.join(others.hint("shuffle_hash"), key, "left_anti").select(documents.columns))
