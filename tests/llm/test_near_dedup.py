import itertools
import random

from odd_rows import ODD

from mailpulse.llm.components import components
from mailpulse.llm.near_dedup import near_duplicates, without_near_duplicates


def shingles(text):
    found, seen = [], {}
    words = text.split()
    for i in range(max(len(words) - 4, min(len(words), 1))):
        shingle = tuple(words[i : i + 5])
        seen[shingle] = seen.get(shingle, 0) + 1
        found.append((shingle, seen[shingle]))
    return found


def common(a, b):
    """The length of the longest common sequence, by the whole table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b, 1):
            row[j] = above[j - 1] + 1 if x == y else max(above[j], row[j - 1])
    return row[-1]


def expected_classes(rows):
    own = {i: shingles(t) for i, t in rows}
    root = {i: i for i in own}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(own, 2):
        m = common(own[a], own[b])
        if m and m / (len(own[a]) + len(own[b]) - m) >= 0.8:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in own}


def edited(words, edits, rng):
    words = [*words]
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_classes_are_those_of_all_pairs(documents):
    rng, rows = random.Random(4), []
    for _ in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(60, 120))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            rows.append((len(rows), " ".join(edited(base, edits, rng))))
        half = len(base) // 2
        rows.append((len(rows), " ".join(base[half:] + base[:half])))  # the same words in another order
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected_classes(rows)
    assert sorted(r.doc_id for r in found if r.kept) == sorted({r.class_id for r in found})


def test_short_texts_that_gain_words(documents):
    rows = []
    for size in (*range(5, 30), 50, 54, 60):
        for more in (0, 1, 2, 3):
            rows.append((len(rows), " ".join(f"w{size}x{i}" for i in range(size + more))))
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected_classes(rows)


def test_a_large_group_of_near_copies(documents):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(base, 1 + i % 2, rng))) for i in range(300)]
    rows += [(1000 + i, " ".join(f"other{rng.randrange(10**6)}" for _ in range(80))) for i in range(50)]
    kept = without_near_duplicates(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(1000, 1050)]
    assert kept.columns == documents(rows).columns


def test_pages_of_one_template(documents):
    """More pages than a sketch may pair share a template; those with little text of their own are alike."""
    rng, rows = random.Random(8), []
    template = [f"t{i}" for i in range(70)]
    for i in range(130):
        page = [*template]
        for k in range(1 + i % 5):
            page[6 + 12 * k : 6 + 12 * k] = [f"own{i}x{k}"] * rng.randrange(1, 3)
        rows.append((i, " ".join(page[: rng.choice([70, 75, 90])])))
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected_classes(rows)


def test_odd_rows(odd_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == len(ODD)
    classes = {r.doc_id: r.class_id for r in found if r.doc_id not in (9, None)}
    assert classes[2] == classes[1] == 1 and classes[3] == classes[4] == 3 and classes[6] == 6
    assert near_duplicates(odd_documents.limit(0)).count() == 0
    staying = without_near_duplicates(odd_documents)
    assert staying.count() == len({r.class_key for r in found})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (205, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {205: 200}
