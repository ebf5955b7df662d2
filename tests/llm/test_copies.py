"""Repeated passages, repeated lines and near copies against brute force."""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import combinations
from pathlib import Path

from pricelens.llm.components import connected_components
from pricelens.llm.corpus import saved
from pricelens.llm.line_dedup import LineRule, repeated_lines, without_repeated_lines
from pricelens.llm.near_copies import link_copies
from pricelens.llm.repeated_passages import remove_repeated_passages
from tests.llm.cases import documents, frame, words


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def numbered_words(line):
    seen = Counter()
    for word in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)):
        seen[word] += 1
    return {(word, k) for word, times in seen.items() for k in range(times)}


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def smallest_reachable(nodes, links):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {x for e in edges for x in e if e != (7, 7)}
    assert got == smallest_reachable(nodes, [e for e in edges if e != (7, 7)])


def test_near_copies(spark):
    sets = {i: shingle_set(t) for i, t in documents().items()}
    want = smallest_reachable(sets, [(a, b) for a, b in combinations(sets, 2) if alike(sets[a], sets[b])])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_copies(frame(spark)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert link_copies(frame(spark, {})).count() == 0


def repeats(texts):
    seen, found = [], set()
    for i, text in sorted(texts.items()):
        for n, line in enumerate((text or "").split("\n")):
            if own := numbered_words(line):
                if any(alike(own, other) for other in seen):
                    found.add((i, n))
                seen.append(own)
    return found


def test_repeated_lines(spark):
    texts = documents() | {60: "A Title\n日本語の行です\nfive words are one line\n\n}", 61: "a  title\nA\n\n日本語の行です\nFive words are one line\n}\n}"}
    want = repeats(texts)
    assert {(61, 0), (61, 3), (61, 4), (61, 5), (61, 6)} <= want
    assert {tuple(r) for r in repeated_lines(frame(spark, texts)).collect()} == want
    left = {r.doc_id: r.text for r in without_repeated_lines(frame(spark, texts)).collect()}
    for i, text in texts.items():
        assert left[i] == (None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in want))
    assert repeated_lines(frame(spark, {})).count() == 0


def test_lines_with_changed_words(spark):
    line = words(7, 12)
    texts = {1: " ".join(line), 2: " ".join([*line[:6], "other", *line[7:]]), 3: " ".join([*line[:5], "two", "others", *line[7:]])}
    assert {tuple(r) for r in repeated_lines(frame(spark, texts)).collect()} == {(2, 0)} == repeats(texts)


def test_groups_of_lines_near_the_threshold(spark):
    draw, texts = random.Random(5), {}
    bases = [words(s, n) for s, n in ((20, 8), (21, 16), (22, 30), (23, 90), (24, 260))]
    for k in range(240):  # lines of one group differ from each other by about as much as the threshold allows
        base = bases[k % 5]
        changed = [w if draw.random() > 0.08 else draw.choice(["the", "of", f"w{k}"]) for w in base if draw.random() > 0.04]
        texts[k] = " ".join(changed) + "\nthe of the of " + draw.choice(["the", "and of", "a b"])
    want = repeats(texts)
    for rule in (LineRule(), LineRule(frequent=40, tries=1, cell=50)):
        assert {tuple(r) for r in repeated_lines(frame(spark, texts), rule).collect()} == want


def test_repeated_passages(spark):
    texts = documents() | {70 + k: f"{k} " * 40 + documents()[5][:300] + f" {k}" * 40 for k in range(8)}
    texts |= {50: "ab" * 200, 51: "q" + "ab" * 90, 52: (documents()[5] or "")[30:160] + "!"}
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept)
    for together in (64, 2, 0):  # with 0, every window is dealt by its own bytes
        rows = remove_repeated_passages(frame(spark, texts), together).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in rows} == want
    assert remove_repeated_passages(frame(spark, {})).count() == 0


def test_saved_frames_free_their_shuffle_files(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffled = lambda: {f for folder in folders for f in Path(folder).glob("*/shuffle_*.data")}
    before = shuffled()
    saved(spark.range(1000).repartition(3, "id"), "lines")
    for _ in range(50):  # files are removed in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
