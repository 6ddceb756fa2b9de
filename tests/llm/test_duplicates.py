"""Duplicate removal against plain Python over small invented texts."""

import random
import re
from collections import Counter

import numpy as np
import xxhash

from postpulse.llm import line_dedup, passages, simhash, suffix_dedup
from postpulse.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=1, count=30):
    """Invented texts that share passages, with empty, null, blank, one-byte and repeated ones among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 6))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    rows = []
    for i in range(count):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(shared), " ".join(rng.choices(words, k=20))]
        rows.append((i, "\n".join(parts)))
    return [*rows, (count, None), (count + 1, ""), (count + 2, " \n\t "), (count + 3, rows[3][1]), (count + 4, "x" * 900), (None, rows[5][1])]


def test_repeated_passages(documents):
    rows = texts()
    found = {r.doc_id: r for r in passages.drop_repeated_passages(documents(rows), block_bytes=2000).collect()}
    split = {i: WORD.findall(t or "") for i, t in rows}
    order = lambda i: -1 if i is None else i
    first = {}
    for i in sorted(split, key=order):
        for a in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][a : a + 13]), i)
    assert len(found) == len(rows)
    for i, words in split.items():
        gone = {a + k for a in range(len(words) - 12) if order(first[tuple(words[a : a + 13])]) < order(i) for k in range(13)}
        assert found[i].n_words == len(words) and found[i].n_removed == len(gone)
        assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert sum(s.n_words for s in found[i].spans) == len(gone)
    assert sum(r.n_removed for r in found.values())


def test_repeated_strings(documents):
    rows, length = texts(), 80
    found = sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_dedup.drop_repeated_strings(documents(rows), length, block_bytes=3000).collect())
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[a : a + length] for d in data for a in range(len(d) - length + 1))
    expected = []
    for d in data:
        gone = {a + k for a in range(len(d) - length + 1) if seen[d[a : a + length]] > 1 for k in range(length)}
        expected.append((len(d), len(gone), bytes(b for k, b in enumerate(d) if k not in gone)))
    assert found == sorted(expected)


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(5)
    for text in (b"banana" * 9, b"aaaaaaaab", b"ba", b"z", bytes(rng.integers(97, 100, 400, dtype=np.uint8))):
        data = np.frombuffer(text, np.uint8)
        depth = 8 * (len(text) // 8 + 1)
        order = suffix_dedup.suffix_array(data, suffix_dedup.eight_bytes(data, depth), depth)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_similar_lines_keep_the_first(documents):
    rng = random.Random(2)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(12)]
    near = [line[:100] + "x" + line[101:] for line in lines]
    rows = [(1, "\n".join(lines[:6])), (0, "\n".join(near[:3] + ["Hi", "hi "])), (2, "\n".join(lines[5:] + ["", "", "HI"])), (3, None), (4, ""), (5, lines[0]), (None, near[8])]
    found = {r.doc_id: r for r in line_dedup.drop_similar_lines(documents(rows), block_bytes=1000).collect()}
    assert found[0].text == "\n".join(near[:3] + ["Hi"])
    assert found[1].text == "\n".join(lines[3:6])
    assert found[2].text == "\n".join([*lines[6:8], *lines[9:], "", ""])
    assert (found[3].text, found[4].text, found[5].text, found[None].text) == (None, "", "", near[8])
    assert found[1].source == "web" and found[1].block == 1


def test_linked_lines_of_a_group():
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdef ", k=k)) for k in (3, 8, 60, 60, 100, 100)]
    lines = []
    for line in rng.choices(base, k=120):
        at = rng.randrange(len(line))
        lines.append(line[:at] + rng.choice("xyz") + line[at + 1 :])
    groups = np.array(rng.choices(range(4), k=120))
    sets = [set(line_dedup.shingles([line])[1].tolist()) for line in lines]
    near = [(a, b) for a in range(120) for b in range(a) if groups[a] == groups[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    component = list(range(120))
    for _ in near:
        for a, b in near:
            component[a] = component[b] = min(component[a], component[b])
    root = line_dedup.linked(groups, lines, 0.8).tolist()
    assert len(set(zip(root, component))) == len(set(root)) == len(set(component)) < 120
    assert line_dedup.linked(np.empty(0, int), [], 0.8).tolist() == []


def test_lines_of_a_common_key_meet_across_parts(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEY_CHARS", 2000)
    line = " ".join("".join(random.Random(4).choices("abcdefgh", k=200)) for _ in range(2))
    rows = [(i, f"{line} {i}") for i in range(60)]
    found = line_dedup.drop_similar_lines(documents(rows)).where("n_removed = 0").collect()
    assert [r.doc_id for r in found] == [0]


def test_variants_near_only_their_template_are_joined_across_parts(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEY_CHARS", 2000)
    template = "".join(random.Random(5).choices("abcdefgh", k=200))
    places = [(a, b) for a in range(9, 190, 10) for b in range(a + 10, 190, 10)]
    chosen = enumerate(random.Random(6).sample(places, 80), 0x4E00)
    variants = ["".join(chr(sign) if i in pair else c for i, c in enumerate(template)) for sign, pair in chosen]
    sets = [set(line_dedup.shingles([line])[1].tolist()) for line in [template, *variants]]
    near = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    assert all(near[0]) and all(sum(row) == 2 for row in near[1:])
    found = line_dedup.drop_similar_lines(documents(list(enumerate([*variants, template])))).where("n_removed = 0").collect()
    assert [r.doc_id for r in found] == [0]


def test_near_duplicates_link_fingerprints(documents):
    base = [(i, t) for i, t in texts(3, 60)]
    near = [(100 + i, (t or "") + " end") for i, t in base[:40]]
    rows = base + near
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a : a + 3]).encode(), 42) for a in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint % 2**64 == prints[i]
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min((group[a], group[b]), key=lambda i: (i is None, i))
    assert {i: r.component_id for i, r in found.items()} == group
    kept = [r.doc_id for r in simhash.keep_first(documents(rows + rows[:1])).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({g for g in group.values() if g is not None})


def test_texts_under_one_id_are_told_apart(documents):
    first, second = "the quick brown fox jumps over the lazy dog", "a wholly different text about tides and ships"
    rows = [(5, first), (5, second), (5, second), (6, first), (7, second), (None, second), (8, None), (8, "")]
    kept = [(r.doc_id, r.text) for r in simhash.keep_first(documents(rows)).collect()]
    assert sorted(k for k in kept if k[0] == 5) == [(5, second), (5, first)] and (None, second) in kept
    assert len(kept) == 4 and len([k for k in kept if k[0] == 8]) == 1


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100)] + [(300, 200), (200, 200), (300, 200)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 101)} | {(300, 200)}


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for job in (passages.drop_repeated_passages, suffix_dedup.drop_repeated_strings, line_dedup.drop_similar_lines, simhash.near_duplicates, simhash.keep_first):
        assert job(empty).count() == 0


def test_short_and_long_similar_lines_share_keys():
    rng = random.Random(9)
    for length in (12, 16, 20, 40, 44, 52, 60, 100):
        # One character at the end of a line of at least 12 leaves a similarity of 0.8 or more.
        lines = ["".join(rng.choices("abcdefghij klmnop", k=length)) for _ in range(1000)]
        keys = [set(zip(*map(np.ndarray.tolist, line_dedup.line_keys(side)))) for side in (lines, [line + "x" for line in lines])]
        assert len({line for line, _ in keys[0] & keys[1]}) >= 980


def test_line_counts_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([(1, "a line\na line", 7, 8)], "doc_id long, text string, n_lines int, n_removed int")
    assert [tuple(r) for r in line_dedup.drop_similar_lines(docs).collect()] == [(1, "a line", 2, 1)]
    assert [tuple(r) for r in line_dedup.drop_similar_lines(docs, counts=False).collect()] == [(1, "a line", 7, 8)]
