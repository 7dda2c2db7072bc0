import os
import random

import numpy as np
from texts import prose

from roadedits.llm.components import components
from roadedits.llm import neardup
from roadedits.llm.neardup import near_duplicate_classes, probability_minhash


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = "".join(c if c.isalnum() or not c.isascii() else " " for c in words).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_classes_equal_brute_force(spark):
    r = random.Random(7)
    rows = []
    for group in range(12):
        base = prose(100 + group, 120).split()
        for _ in range(r.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    got = {x.doc_id: x.class_id for x in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_classes(rows)


def filled_templates(texts, exchanged):
    """Made-up texts of one template, each with some words of its own."""
    r, base = random.Random(11), prose(300, 300).split()
    rows = []
    for i in range(texts):
        copy = list(base)
        for k in r.sample(range(len(base)), r.randint(*exchanged)):
            copy[k] = f"own{i}x{k}"
        rows.append((i, " ".join(copy)))
    return rows


def classes_by_all_pairs(rows):
    sets = [shingle_set(t) for _, t in rows]
    place = {s: k for k, s in enumerate(set().union(*sets))}
    spread = np.bincount([place[s] for one in sets for s in one])
    has = np.zeros((len(sets), len(place)), bool)
    for i, one in enumerate(sets):
        has[i, [place[s] for s in one]] = True
    has, size = has[:, spread > 1].astype(np.float32), np.array([len(one) for one in sets])
    both = (has @ has.T).astype(np.int64)
    near = (both >= 0.8 * (size[:, None] + size - both)) | np.eye(len(sets), dtype=bool)
    root = np.arange(len(sets))
    while True:
        least = np.array([root[row].min() for row in near])
        if (least == root).all():
            return dict(enumerate(root.tolist()))
        root = least


def test_large_group_from_a_template_keeps_every_link(spark, monkeypatch):
    rows = filled_templates(3000, (4, 9))
    wanted = classes_by_all_pairs(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert 500 < len(set(wanted.values())) < 2500
    assert {x.doc_id: x.class_id for x in near_duplicate_classes(docs).collect()} == wanted
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 300)
    assert {x.doc_id: x.class_id for x in near_duplicate_classes(docs).collect()} == wanted


def shuffle_files(spark):
    """Size of every shuffle file that the session has on disk."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f"{d}/{name}": os.path.getsize(f"{d}/{name}") for folder in folders for d, _, names in os.walk(folder)
            for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_texts_without_a_similar_one_are_not_shuffled(spark, monkeypatch):
    rows = [(i, prose(1000 + i, 4000)) for i in range(150)]
    rows.append((150, rows[0][1] + " edited"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).localCheckpoint()
    before, moved, write = shuffle_files(spark), {}, neardup.written

    def written(df, purpose):
        out = write(df, purpose)
        moved.update(shuffle_files(spark))  # now, as Spark removes files that it no longer needs
        return out

    monkeypatch.setattr(neardup, "written", written)
    classes = {x.doc_id: x.class_id for x in near_duplicate_classes(docs).collect()}
    assert classes == {i: i % 150 for i in range(151)}
    assert 0 < sum(size for name, size in moved.items() if name not in before) < 0.2 * sum(len(text) for _, text in rows)


def test_narrowed_rows_keep_every_wanted_value(spark):
    rows = spark.range(-5000, 5000).selectExpr("id as key", "id % 7 as other")
    wanted = spark.range(-5000, 5000, 50).selectExpr("id as key")
    got = neardup._narrowed(rows, "key", wanted)
    assert got.columns == ["key", "other"]
    assert got.join(wanted, "key").count() == 200 and got.count() < 220
    assert neardup._narrowed(rows, "key", wanted.limit(0)).count() == 0


def test_odd_rows(odd_docs, no_docs):
    got = {x.doc_id: x.class_id for x in near_duplicate_classes(odd_docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, 12: 12, 13: 13, 14: 14}
    assert near_duplicate_classes(no_docs).count() == 0


def test_registers_agree_as_often_as_texts_are_similar():
    r = np.random.default_rng(1)
    common, left, right = (r.integers(1, 1 << 63, n, dtype=np.uint64) for n in (600, 200, 200))
    element = np.concatenate([common, left, common, right])
    owner = np.repeat([0, 1], 800)
    a, b = probability_minhash(element, owner, np.ones(1600), 2, 4096)
    assert abs((a == b).mean() - 0.6) < 0.04
    alone = probability_minhash(element[:800], owner[:800], np.ones(800), 1, 4096)
    assert (alone[0] == a).all()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(101, 100), (7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}
