"""Exact, near-duplicate and line deduplication against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from odd import components, no_documents, odd_documents
from orderstar.llm import exact_dedup, line_dedup, simhash
from orderstar.operators.components import connected_components


def test_exact_duplicates_match_brute_force(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "").encode()).hexdigest()
        groups[digest].append(r["doc_id"])
    for frequent in (2, 1_000):  # few frequent texts: the rest take the ordinary shuffle
        found = defaultdict(list)
        for r in exact_dedup.exact_duplicates(docs, frequent=frequent, counters=frequent * 2).collect():
            found[r["text_sha256"]].append(r)
        assert {k: sorted(map(str, v)) for k, v in groups.items()} == \
            {k: sorted(str(r["doc_id"]) for r in v) for k, v in found.items()}
        for digest, rows in found.items():
            known = [i for i in groups[digest] if i is not None]
            assert {r["keep_id"] for r in rows} == {min(known) if known else None}
            assert {r["group_size"] for r in rows} == {len(rows)}
            assert sum(r["kept"] for r in rows) == 1
    assert exact_dedup.exact_duplicates(no_documents(spark)).count() == 0


def slow_fingerprint(text: str | None, words: int) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(spark):
    docs = odd_documents(spark).where("doc_id <> 6 or doc_id is null")
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id > 2").collect()}
    texts |= {100: "One two THREE two one", 101: "É two", 102: "a b c " * 50}
    for text in texts.values():
        assert simhash.fingerprint(text.encode() if text is not None else None) == slow_fingerprint(text, 3)


def test_near_fingerprints_are_all_connected(spark):
    rng = random.Random(1)
    prints = {0, 1, 3, 7, 15, 1 << 63, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(6):  # chains of one to four flipped bits, in all blocks
            prints.add(base)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                base ^= 1 << bit
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a)}
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r["node"] % 2**64: r["root"] for r in connected_components(links).collect()}
    found = defaultdict(set)
    for p in prints:
        found[roots.get(p, ("alone", p))].add(p)
    wanted = defaultdict(set)
    for p, root in expected.items():
        wanted[root].add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = odd_documents(spark)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    assert group[1] == 1 and group[3] == group[4] == group[5] == group[10] == 3 and group[6] == 6
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component_id"] for r in found})
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(1, 400)] + [(1_000, i) for i in range(1_001, 1_400)] + [(5_000, 5_000), (None, 3)]
    df = spark.createDataFrame(random.Random(2).sample(edges, len(edges)), "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert len({roots[i] for i in range(1, 401)}) == 1 and len({roots[i] for i in range(1_000, 1_400)}) == 1
    assert roots[1] != roots[1_000] and 5_000 not in roots


def line_shingles(line: str) -> set[bytes]:
    data = line.encode()
    return {data[i:i + 8] for i in range(max(1, len(data) - 7))}


def test_similar_lines_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("har", "bel", "tor", "min", "sal", "quo") for b in ("bour", "ding", "mento", "a", "ux")]
    lines = []
    for _ in range(60):
        line = rng.choices(words, k=rng.randint(3, 25))
        for _ in range(rng.randint(1, 5)):
            lines.append(" ".join(line))
            line = list(line)
            line[rng.randrange(len(line))] = rng.choice(words)
    rng.shuffle(lines)
    docs = spark.createDataFrame([(i // 3, "\n".join(lines[i:i + 3])) for i in range(0, len(lines), 3)],
                                 "doc_id long, text string")
    sets = {x: line_shingles(x) for x in lines}
    expected = components(lines, lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = line_dedup.duplicate_lines(docs).collect()
    assert len(found) == len(lines)
    keep, first = defaultdict(set), {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["line"])):
        line = lines[r["doc_id"] * 3 + r["line"]]
        first.setdefault(expected[line], (r["doc_id"], r["line"]))
        keep[expected[line]].add((r["keep_doc_id"], r["keep_line"]))
        assert r["kept"] == ((r["doc_id"], r["line"]) == first[expected[line]])
    assert keep == {root: {place} for root, place in first.items()}


@pytest.mark.parametrize("at_once, part", [(1 << 20, 10_000), (20_000, 300)])  # compared as one group, or split first
def test_lines_of_one_template_match_brute_force(spark, monkeypatch, at_once, part):
    monkeypatch.setattr(line_dedup, "AT_ONCE", at_once)
    monkeypatch.setattr(line_dedup, "PART_LINES", part)
    rng = np.random.default_rng(4)
    start, end = ("the harbour office of the northern islands reports for berth ",
                  " that the evening ferry left on time and all of its cargo was landed safely before the night")

    def code(n):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), n))
    lines = []
    for _ in range(1_000):  # two lines with the same code are similar, others of the template are not quite
        own = code(10)
        lines += [start + own + code(3) + end, start + own + code(3) + end]
    lines = [lines[i] for i in rng.permutation(len(lines))]
    known, sets = {}, []
    for x in lines:
        sets.append(np.array([known.setdefault(s, len(known)) for s in line_shingles(x)]))
    holders = [[] for _ in known]
    for i, own in enumerate(sets):
        for s in own:
            holders[s].append(i)
    everywhere = {s for s, x in enumerate(holders) if len(x) == len(lines)}
    sizes, edges = np.array([len(x) for x in sets]), set()
    for i, own in enumerate(sets):
        both = len(everywhere) + np.bincount(np.concatenate([holders[s] for s in own if s not in everywhere]).astype(int),
                                             minlength=len(lines))
        edges |= {(i, int(j)) for j in np.flatnonzero(both >= 0.8 * (sizes[i] + sizes - both)) if i < j}
    assert 1_000 <= len(edges) < 2_000
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    keep = {r["doc_id"]: r["keep_doc_id"] for r in line_dedup.duplicate_lines(docs).collect()}
    assert [e for e in edges if keep[e[0]] != keep[e[1]]] == []
    assert len(set(keep.values())) >= len(lines) - len(edges)


def test_duplicate_lines_leave_the_text(spark):
    docs = spark.createDataFrame([
        (2, "The ferry leaves for the islands at nine.\nOnly here, a line of its own.", 1, "x"),
        (1, "A first line about boats.\n\nThe ferry  leaves for the islands at nine!", 1, "x"),
        (3, "the ferry leaves for the islands at nine.", 1, "x"), (4, None, 1, "x"), (5, "", 1, "x")],
        "doc_id long, text string, n_chars long, line string")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in line_dedup.drop_duplicate_lines(docs).collect()}
    own = "Only here, a line of its own."
    assert left[2] == (own, len(own)) and "ferry" in left[1][0] and 3 not in left
    assert left[4][0] is None and left[5][0] == ""


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_line_dedup_of_odd_tables(spark, make):
    docs = make(spark)
    left = line_dedup.drop_duplicate_lines(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.select("text").collect()]
    assert sum("ferry" in (t or "") for t in texts) == (1 if docs.count() else 0)
