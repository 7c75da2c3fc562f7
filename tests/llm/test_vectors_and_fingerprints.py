"""Vector codes, vector clusters and text fingerprints against plain versions, on built rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracksmith.llm import centroids, codebooks
from tracksmith.llm.centroids import nearest_centroids, pivot_pairs, vector_clusters
from tracksmith.llm.codebooks import vector_codes
from tracksmith.llm.fingerprints import edit_sensitivity, near_fingerprints, with_next_text

VECTORS = "vec_id long, embedding array<double>, label int, key string, cluster int"


def vectors(n: int = 300) -> list:
    """Clustered vectors, a third of them equal, and rows that have to be left out."""
    draw = np.random.default_rng(1)
    middles = draw.normal(0, 1, (7, 64))
    rows = []
    for i in range(n):
        vector = middles[0] if i % 3 == 0 else middles[i % 7] + draw.normal(0, 0.2, 64)
        rows.append((i, [float(x) for x in vector], i % 4 or None, "x", 1))
    odd = [None, [], [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("inf")] + [0.5] * 63, [0.25] * 32]
    return rows + [(-i, v, 1, None, None) for i, v in enumerate(odd, 1)] + rows[5:6]


def usable_numbers(rows: list) -> list:
    kept = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(r[0], r[2], [int(np.floor(256 * x)) for x in r[1]]) for r in kept]


def squared(a: list, b: list) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def nearest(point: list, entries: list) -> int:
    return min(range(len(entries)), key=lambda e: (squared(point, entries[e]), e))


def means(members: list, entries: list) -> list:
    """``entries`` after one update, from (entry, point) pairs."""
    out = []
    for e, entry in enumerate(entries):
        own = [p for a, p in members if a == e]
        out.append([sum(x) // len(own) for x in zip(*own, strict=True)] if own else entry)
    return out


def joined(numbers: list) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_vector_codes_equal_plain_lloyd(spark):
    rows = vectors()
    kept = sorted(usable_numbers(rows), key=lambda r: r[0])
    expected, entries = {i: ["", 0] for i in range(len(kept))}, []
    for at in range(0, 64, 4):
        parts = [r[2][at : at + 4] for r in kept]
        book = parts[:64]
        for _ in range(2):
            book = means([(nearest(p, book), p) for p in parts], book)
        for i, p in enumerate(parts):
            e = nearest(p, book)
            expected[i] = [expected[i][0] + f"{e:02x}", expected[i][1] + squared(p, book[e])]
        entries += [x for entry in book for x in entry]
    by_label: dict = {}
    for i, (_, label, _) in enumerate(kept):
        by_label[label] = by_label.get(label, 0) + expected[i][1]
    want = sorted((r[0], *expected[i], by_label[r[1]], joined(entries)) for i, r in enumerate(kept))
    got = vector_codes(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert sorted(map(tuple, got.collect())) == want


def test_members_move_only_when_their_entry_changes(spark):
    """More rounds give the plain result too, so members that moved and members that stayed are both counted."""
    rows = vectors(150)
    kept = [r[2] for r in sorted(usable_numbers(rows), key=lambda r: r[0])]
    books = codebooks.learn_codebooks(spark, spark.createDataFrame(rows, VECTORS), "vec_id", "embedding", parts=2, entries=5, rounds=6)
    for position in range(2):
        parts = [k[32 * position : 32 * position + 32] for k in kept]
        book = parts[:5]
        for _ in range(6):
            book = means([(nearest(p, book), p) for p in parts], book)
        assert books[position].tolist() == book


def test_vector_clusters_equal_plain_lloyd(spark):
    rows = vectors()
    kept = sorted(usable_numbers(rows), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[2]))
    points = [r[2] for r in kept]
    middles = points[: centroids.CLUSTERS]
    for _ in range(centroids.ROUNDS):
        middles = means([(nearest(p, middles), p) for p in points], middles)
    cluster = [nearest(p, middles) for p in points]
    distance = [squared(p, middles[c]) for p, c in zip(points, cluster, strict=True)]
    inertia = [sum(d for d, c in zip(distance, cluster, strict=True) if c == k) for k in range(len(middles))]
    want = sorted((r[0], c, d, inertia[c], sum(distance), joined(middles[c])) for r, c, d in zip(kept, cluster, distance, strict=True))
    assert sorted(map(tuple, vector_clusters(spark.createDataFrame(rows, VECTORS)).collect())) == want


@pytest.mark.parametrize("spread", [0, 1, 50, 2**26])
def test_bounds_never_hide_the_nearest_centroid(spread):
    draw = np.random.default_rng(spread)
    points = draw.integers(-spread, spread + 1, (500, 64))
    middles = np.concatenate([points[:20], points[:5], points[20:30] + 1])
    pivots = pivot_pairs(middles)
    to_pivots = centroids.distances(points, pivots) if len(pivots) else np.zeros((500, 0))
    cluster, best, _ = nearest_centroids(points, to_pivots, middles, pivots)
    plain = ((points[:, None] - middles[None]) ** 2).sum(2)
    assert (cluster == plain.argmin(1)).all() and (best == plain.min(1)).all()


def test_bounds_skip_distances_of_clustered_vectors():
    draw = np.random.default_rng(3)
    middles = draw.integers(-500, 500, (40, 64))
    points = np.repeat(middles, 50, axis=0) + draw.integers(-20, 20, (2000, 64))
    pivots = pivot_pairs(middles)
    computed = nearest_centroids(points, centroids.distances(points, pivots), middles, pivots)[2]
    assert computed < len(points) * len(middles) / 4


@pytest.mark.parametrize("run", [vector_codes, vector_clusters])
def test_tables_without_usable_vectors_give_no_rows(spark, run):
    rows = [r for r in vectors(3) if r[0] < 0 and (r[1] is None or len(r[1]) != 32)]
    assert run(spark.createDataFrame([], VECTORS)).count() == 0
    assert run(spark.createDataFrame(rows, VECTORS)).count() == 0


@pytest.mark.parametrize("run", [vector_codes, vector_clusters])
def test_vectors_of_any_size_are_taken(spark, run):
    rows = [(i, [1e300 * (-1) ** i] * 64, 1, "", 0) for i in range(70)]
    assert run(spark.createDataFrame(rows, VECTORS)).count() == 70


def words(seed: int, n: int) -> list:
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def test_next_texts_follow_descending_keys(spark):
    draw = random.Random(4)
    keys = [*range(50), *(draw.randrange(2**62) for _ in range(300)), -(2**63), 2**63 - 1]
    rows = [(k, f"text {k}") for k in dict.fromkeys(keys)]
    order = sorted((k for k, _ in rows), reverse=True)
    want = {k: f"text {n}" for k, n in zip(order, order[1:] + order[:1], strict=True)}
    got = with_next_text(spark.createDataFrame([*rows, (None, "no key")], "doc_id long, text string"), "doc_id", "text").collect()
    assert {r["doc_id"]: r["next_text"] for r in got} == want | {None: None} and len(got) == len(rows) + 1


def test_likeness_follows_what_texts_share(spark):
    base = words(1, 400)
    texts = [None, "", " \n", "one", "İstanbul ΣΑΣ 漢字 😀 x", " ".join(base), " ".join(base), " ".join(words(2, 400)),
             " ".join(base[:399] + ["changed"]), " ".join(words(3, 200_000))]
    rows = [(i, t, "k", 7, "c") for i, t in enumerate(texts)]
    rows.append(rows[5])  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, range int, content string")
    got = {r["doc_id"]: r for r in edit_sensitivity(spark, docs).collect()}
    assert len(got) == len(texts) and edit_sensitivity(spark, docs).count() == len(rows)
    for i in {*range(len(texts))} - {5}:
        text, after = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert got[5]["fingerprint"] == got[6]["fingerprint"] != got[7]["fingerprint"]
    assert got[6]["near_next"] == 1 and got[6]["near_edited"] < 1  # the halves of one text in another order
    assert got[7]["near_next"] < 0.4 and 0.25 < got[7]["near_edited"] < 0.75 and 0.25 < got[9]["near_edited"] < 0.75
    bits = [int(got[i]["fingerprint"], 16) for i in range(len(texts))]
    assert (bits[5] ^ bits[8]).bit_count() <= 12 and got[0]["fingerprint"] == got[1]["fingerprint"] == "0" * 32
    assert edit_sensitivity(spark, docs.where("false")).count() == 0


@pytest.mark.parametrize("radius", [0, 3, 6, 7])
def test_block_tables_find_every_near_fingerprint(spark, radius):
    draw = random.Random(radius)
    centres = [draw.getrandbits(128) for _ in range(20)]
    prints = {0, 2**128 - 1, *centres}
    for centre in centres:
        for n in range(12):
            near = centre
            for bit in draw.sample(range(128), n):
                near ^= 1 << bit
            prints.add(near)

    def halves(p: int) -> tuple:
        return tuple(int.from_bytes(h, "big", signed=True) for h in (p.to_bytes(16, "big")[:8], p.to_bytes(16, "big")[8:]))

    searched = sorted(prints)[::3]
    table = spark.createDataFrame([halves(p) for p in prints], "high long, low long")
    queries = spark.createDataFrame([halves(p) for p in searched], "high long, low long")
    found = near_fingerprints(table, queries, radius).select("high", "low", F.explode("near").alias("n")).select("high", "low", "n.*")
    want = sorted((*halves(p), *halves(q)) for p in prints for q in searched if (p ^ q).bit_count() <= radius)
    assert sorted(map(tuple, found.collect())) == want
