"""Fingerprints, clusters and the filter audit against brute force."""

import hashlib
import re
from itertools import combinations, permutations

import xxhash

from pricelens.llm.centroids import cluster_vectors
from pricelens.llm.filter_audit import audit_filters, document_stream
from pricelens.llm.fingerprints import link_fingerprints
from tests.llm.cases import documents, frame, words
from tests.llm.test_copies import smallest_reachable


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    found = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_close_fingerprints(spark):
    base = words(9, 600)
    texts = documents() | {100 + k: " ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(60)}
    want = {i: fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if (want[a] ^ want[b]).bit_count() <= 2]
    assert any(want[a] != want[b] for a, b in links)
    groups = smallest_reachable(texts, links)
    rows = link_fingerprints(frame(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{want[i]:016x}", groups[i]) for i in texts}
    assert link_fingerprints(frame(spark, {})).count() == 0


def test_clusters(spark):
    draw = [[((i * 37 + k * 11) % 97 - 48) / 50 for k in range(4)] for i in range(200)]
    vectors = dict(enumerate(draw)) | {300 + k: draw[5] for k in range(50)}
    odd = {400: None, 401: [], 402: [1.0, 2.0, 3.0], 403: [1.0, None, 0.0, 0.0], 404: [float("nan"), 0.0, 0.0, 0.0], 405: [float("-inf"), 0.0, 0.0, 0.0]}
    table = spark.createDataFrame([(i, v, 3) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, cluster int").repartition(3)
    whole = {i: [int(64 * x // 1) for x in v] for i, v in vectors.items()}
    for clusters in (5, 16):
        centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]
        for _ in range(4):
            away = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}
            last = centroids
            members = [[whole[i] for i in whole if away[i][1] == k] for k in range(clusters)]
            centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
        total = {k: sum(d for d, own in away.values() if own == k) for k in range(clusters)}
        digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last]
        want = {(i, k, d, total[k], sum(total.values()), digest[k]) for i, (d, k) in away.items()}
        assert {tuple(r) for r in cluster_vectors(table, clusters, size=4).collect()} == want
    assert cluster_vectors(table.where("vec_id > 399")).count() == 0


def test_filters_in_every_order(spark, scratch):
    long = " ".join(words(5, 300))
    texts = documents() | {40 + k: t for k, t in enumerate([long, long + " #", long.upper(), long, "A B", "A B", None, long + " #"])}
    docs = frame(spark, texts)
    marks = {i: (i % 3 == 0, i % 4 == 0) for i in texts if i % 2}
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(999, 1, None)], "doc_id long, quality int, toxic int")
    # larger ids come first, so that most verdicts on repeated texts are taken back later
    for low, high in ((45, 99), (20, 45), (0, 20)):
        docs.where(f"doc_id >= {low} and doc_id < {high}").coalesce(1).write.mode("append").parquet(f"{scratch}/documents")

    fails, first = {}, {}
    for i, text in sorted(texts.items()):
        found, text = split(text), text or ""
        rules = [len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), text in first]
        fails[i] = {letter for letter, failed in zip("ABCDE", rules) if failed}
        first.setdefault(text, i)
    source = {r.doc_id: r.source or "" for r in docs.collect()}
    want = {}
    for part in set(source.values()):
        own = [i for i in texts if source[i] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                failing = [i for i in own if letter in fails[i]]
                marked = [sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {letter} for i in own), *marked]
    for part in set(source.values()):
        for letter in "ABCDE":
            steps = [k for k in want if k[0] == part and k[1][k[2] - 1] == letter]
            total = sum(want[k][1] for k in steps)
            for k in steps:
                want[k].append(total)
    stream = document_stream(spark, f"{scratch}/documents", batches=3)
    for _ in range(2):  # a second run finds nothing new
        rows = audit_filters(stream, labels, f"{scratch}/audit", buckets=4).collect()
        assert {tuple(r[:3]): list(r[3:]) for r in rows} == want
