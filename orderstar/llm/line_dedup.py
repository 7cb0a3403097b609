"""Fuzzy deduplication of text lines: MinHash bands, exact Jaccard checks, union-find."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.textbytes import chunks, eight_bytes, mixed
from orderstar.operators.components import connected_components
from orderstar.session import cut, stored, temporary_tables

SIMILARITY = 0.8
# Lines this similar share one of 14 bands of 4 minima with probability 0.9994.
BANDS, ROWS = 14, 4
# Lines before it that a line is compared with in every group that shares a band value.
WINDOW = 3
# A group of FEW lines, or of AT_ONCE bytes, is compared by one task. Larger groups are split by what their lines do
# not have in common; SAMPLE lines tell what they have, and PART_LINES are looked at by one task.
FEW, AT_ONCE, SAMPLE, PART_LINES = 16, 1 << 22, 64, 10_000
# Size of the bitmap (8 MB) that spares most lines without a candidate the way to the exact check.
FILTER_BITS = 1 << 26

_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _lines(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Text index, line number and normalized bytes of all lines with any words."""
    owner, number, lines = [], [], []
    for i, text in enumerate(column.cast(pa.binary()).to_pylist()):
        for n, line in enumerate((text or b"").lower().split(b"\n")):
            if line := b" ".join(line.split()):
                owner.append(i)
                number.append(n)
                lines.append(line)
    return np.array(owner, np.int64), np.array(number, np.int32), lines


def _keys(lines: list[bytes]) -> np.ndarray:
    """A 64-bit key per line, equal for equal lines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def _signatures(lines: list[bytes]) -> np.ndarray:
    """One row of band values per line over its eight-byte shingles."""
    out = np.empty((len(lines), BANDS), np.uint64)
    for first, data, at in chunks(lines, 1 << 19):
        shingles = eight_bytes(data)
        # A shingle belongs to the line it starts in if it ends there too; the first one always does.
        inside = np.ones(len(shingles), bool)
        for back in range(1, 9):
            inside[at[1:] - back] = False
        inside[at[-1]:] = False
        inside[at[:-1]] = True
        short = at[:-1][np.diff(at) <= 8]
        for s, e in zip(short, at[1:][np.diff(at) <= 8]):
            shingles[s] &= np.uint64((1 << 8 * int(e - 1 - s)) - 1)
        starts = np.searchsorted(np.flatnonzero(inside), at[:-1])
        low = (mixed(shingles[inside]) >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((len(at) - 1, BANDS * ROWS), np.uint32)
        for j, factor in enumerate(_FACTORS):
            minima[:, j] = np.minimum.reduceat(low * np.uint32(factor & np.uint64(0xFFFFFFFF)), starts)
        for band in range(BANDS):
            value = np.full(len(minima), band + 1, np.uint64)
            for row in range(ROWS):
                value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + minima[:, band * ROWS + row])
            out[first:first + len(minima), band] = value
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines with their keys; the first of equal lines of a batch also has its bands."""
    for b in batches:
        owner, number, lines = _lines(b.column(1))
        keys = _keys(lines)
        _, first = np.unique(keys, return_index=True)
        bands = _signatures([lines[i] for i in first]).view(np.int64)
        offsets = np.zeros(len(lines) + 1, np.int32)
        offsets[first + 1] = BANDS
        order = np.argsort(first)
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(bands[order].ravel()))
        yield pa.record_batch([b.column(0).take(pa.array(owner)), pa.array(number), pa.array(keys), listed],
                              names=["row", "line", "key", "bands"])


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS that has the bit of every ``key``, whatever their number."""
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts:
        bits = np.frombuffer(r["bits"], np.uint8)
        out[(r["part"] - 1) * len(bits):r["part"] * len(bits)] = bits
    return out


def _texts(bitmap: np.ndarray):
    """Key and text of the lines whose key may be in the bitmap, once for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, _, lines = _lines(b.column(0))
            keys, first = np.unique(_keys(lines), return_index=True)
            bit = keys % FILTER_BITS
            pick = bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            yield pa.record_batch([pa.array(keys[pick]), pa.array([lines[i] for i in first[pick]], pa.binary())],
                                  names=["key", "line"])
    return run


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line and band: 44 bits of the band's value, 20 of the next band's, and the line's key."""
    for b in batches:
        b = b.filter(pc.greater(pc.list_value_length(b.column(1)), 0))
        bands = b.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, BANDS) >> np.uint64(20)
        for i in range(BANDS):
            both = bands[:, i] << np.uint64(20) | bands[:, (i + 1) % BANDS] >> np.uint64(24)
            yield pa.record_batch([pa.array(both.view(np.int64)), b.column(0)], names=["band", "key"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different lines that share a band value; rows come sorted by value and key.

    Each line meets the WINDOW lines before it, and so every other one of a
    small group. It also meets the group's first line, and the first of those
    that share the next band's value as well. ``head`` is 1 if ``a`` is the first
    line of the group, 2 if ``b`` is, else 0.
    """
    both, key = np.empty(0, np.int64), np.empty(0, np.int64)  # the last lines seen
    heads, closer = key, key  # first key with a line's band value, and with both values
    for b in batches:
        seen = len(key)
        both, key = (np.concatenate((old, b.column(i).to_numpy(zero_copy_only=False))) for i, old in enumerate((both, key)))
        new = np.append(True, (both[1:] != both[:-1]) | (key[1:] != key[:-1]))[:len(key)]
        new[:seen] = True
        both, key = both[new], key[new]
        if len(key) == seen:
            continue
        firsts = []
        for group, old in ((both >> 20, heads), (both, closer)):
            at = np.append(True, group[1:] != group[:-1])
            at[:seen] = True
            firsts.append(np.concatenate((old, key[seen:]))[np.maximum.accumulate(np.where(at, np.arange(len(key)), 0))])
        heads, closer = firsts
        near = [(heads[seen:], key[seen:]), (closer[seen:], key[seen:])]
        for back in range(1, min(WINDOW, len(key) - 1) + 1):
            later = np.arange(max(seen, back), len(key))
            later = later[both[later] >> 20 == both[later - back] >> 20]
            near.append((key[later - back], key[later]))
        a, c = (np.concatenate(x) for x in zip(*near))
        head = np.where(np.arange(len(a)) < len(near[0][0]), np.where(a < c, 1, 2), 0)
        pairs = np.unique(np.stack((np.minimum(a, c), np.maximum(a, c), head))[:, a != c], axis=1)
        both, key, heads, closer = (x[-WINDOW:] for x in (both, key, heads, closer))
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(pairs[2].astype(np.int8))],
                              names=["a", "b", "head"])


def shingle_set(line: bytes) -> np.ndarray:
    """Sorted distinct eight-byte shingles; a shorter line is one shingle."""
    found = np.sort(eight_bytes(np.frombuffer(line.ljust(8, b"\0"), np.uint8)))
    return found[np.append(True, found[1:] != found[:-1])]


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = np.sort(np.concatenate((a, b)))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(both) - common)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        keep, known, shingles = [], None, None
        for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
            if x != known:
                known, shingles = x, shingle_set(x)
            keep.append(jaccard(shingles, shingle_set(y)) >= SIMILARITY)
        yield pa.record_batch([b.column(0), b.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _cross_links(key: np.ndarray, root: np.ndarray, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Similar lines of one group that are not linked yet.

    Lines outside the group's largest component are compared with all others,
    all at once for each of them.
    """
    sets = [shingle_set(x) for x in lines]
    size = np.array([len(x) for x in sets])
    known, at = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(size) - size
    roots, of_root = np.unique(root, return_inverse=True)
    marked, found = np.zeros(len(known), bool), []
    for i in np.flatnonzero(of_root != np.bincount(of_root).argmax()):
        own = at[starts[i]:starts[i] + size[i]]
        marked[own] = True
        common = np.add.reduceat(marked[at], starts, dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero((common >= SIMILARITY * (size + size[i] - common)) & (root != root[i]))
        found += [(i, near[j]) for j in np.unique(root[near], return_index=True)[1]]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return key[a], key[b]


def _compared_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New links in every group; rows come sorted by group."""
    rest = None

    def out(rows: pa.Table) -> pa.RecordBatch:
        group, key, root = (rows.column(i).to_numpy() for i in range(3))
        lines, found = rows.column(3).to_pylist(), [(key[:0], key[:0])]
        edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1)) if len(group) else []
        for s, e in zip(edges[:-1], edges[1:]):
            found.append(_cross_links(key[s:e], root[s:e], lines[s:e]))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([b])])
        group = rows.column(0).to_numpy()
        done = int(np.searchsorted(group, group[-1]))
        if done:
            yield out(rows.slice(0, done))
        rest = rows.slice(done)
    if rest is not None:
        yield out(rest)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several of a group's sampled lines have, and by how many lines; negative if by most."""
    for b in batches:
        out = []
        for lines in b.column(1).to_pylist():
            found, n = np.unique(np.concatenate([shingle_set(x) for x in lines]), return_counts=True)
            n = np.where(2 * n > len(lines), n - len(lines) - 1, n)
            out.append((found[n != 1].tobytes(), n[n != 1].astype(np.int8).tobytes()))
        yield pa.record_batch([b.column(0), *(pa.array(c, pa.binary()) for c in (zip(*out) if out else ((), ())))],
                              names=["group", "shingles", "counts"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each line is from what most of its group have, and the rarest shingles in which it differs.

    Similar lines x and y differ in at most (|x| + |y|) / 9 <= |x| / 4 shingles.
    So if they share any difference from the rest, the rarest one they share is
    among the |x| / 4 + 1 rarest of each. A row without a line comes first in
    every part of a group and tells what the group has in common.
    """
    known, n = np.empty(0, np.uint64), np.empty(0, np.int64)
    for b in batches:
        rows, away, parts = [], [], []
        for i, (line, shingles, counts) in enumerate(zip(*(b.column(i).to_pylist() for i in (3, 4, 5)))):
            if line is None:
                known, n = np.frombuffer(shingles, np.uint64), np.frombuffer(counts, np.int8).astype(np.int64)
                continue
            own = shingle_set(line)
            has = np.isin(known, own, assume_unique=True)
            differs = has != (n < 0)
            new = own[np.isin(own, known, assume_unique=True, invert=True)]
            part = np.concatenate((new, known[differs]))
            often = np.concatenate((np.zeros(len(new), np.int64), np.where(n < 0, -n - 1, n)[differs]))
            rows.append(i)
            away.append(9 * len(part) - len(own))
            parts.append(part[np.lexsort((part, often))[:len(own) // 4 + 1]].view(np.int64))
        at = pa.array(rows, pa.int64())
        yield pa.record_batch([b.column(0).take(at), b.column(2).take(at), pa.array(away, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                              names=["group", "key", "away", "parts"])


def _open_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """``groups`` (group, key) whose lines are not all linked yet, equal groups once, with ``root`` and size ``n``."""
    rows = groups.join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    still = (rows.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"),
                                       F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").groupBy("n", "members").agg(F.min("group").alias("group")))
    return rows.join(still.select("group", "n"), "group")


def _split(large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare, and smaller groups that hold all other similar pairs of ``large`` ones.

    A line's differences are taken from the shingles that most of its group have.
    Two similar lines without a common difference are both similar to the line
    that differs least for its length, so all lines are compared with that one.
    Lines with a common difference form a new group, at most about half as large.
    """
    common = (large.where(F.pmod(F.xxhash64("key", "group"), "n") < SAMPLE).groupBy("group")
              .agg(F.slice(F.collect_list("line"), 1, 2 * SAMPLE - 4).alias("lines"))
              .mapInArrow(_common, "group long, shingles binary, counts binary"))
    # A group is dealt out to parts of some thousand lines, each with a row that tells what the group has in common.
    parts = F.ceil(F.col("n") / PART_LINES).cast("int")
    nothing = F.lit(b"")
    heads = (large.select("group", parts.alias("parts")).distinct().join(common, "group", "left")
             .select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("key"),
                     F.lit(None).cast("binary").alias("line"), F.coalesce("shingles", nothing).alias("shingles"), F.coalesce("counts", nothing).alias("counts")))
    rows = heads.unionByName(large.select("group", F.pmod(F.hash("key"), parts).alias("part"), "key", "line"), allowMissingColumns=True)
    apart = stored(rows.repartition("group", "part").sortWithinPartitions("group", "part", F.asc_nulls_first("key"))
                   .mapInArrow(_differences, "group long, key long, away long, parts array<long>"))
    nearest = apart.groupBy("group").agg(F.min_by("key", F.struct("away", "key")).alias("near"))
    hubs = (apart.select("group", "key").join(nearest, "group").where("key <> near")
            .select(F.least("key", "near").alias("a"), F.greatest("key", "near").alias("b")))
    shared = apart.select("group", "key", F.explode("parts").alias("difference"))
    return hubs.distinct(), shared.select(F.xxhash64("group", "difference").alias("group"), "key")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
            .select("a", "b", "line_a", "line_b").mapInArrow(_similar, "a long, b long"))


def similar_lines(sketches: DataFrame, docs: DataFrame, keep: Callable[[DataFrame], DataFrame] = cut) -> DataFrame:
    """(node, root): lines linked, directly or through others, at a Jaccard similarity of 0.8 or more.

    ``sketches`` has ``key`` and ``bands`` of distinct lines, ``docs``
    the ``text`` they come from. Up to four different lines that share a band
    value are all compared. In larger groups, where that would grow with the
    square of their number, each line first meets the group's first one and its
    neighbours. In groups that this does not link as a whole, the lines outside
    the largest component are compared with all others. Groups of over four
    megabytes are first split by what their lines do not have in common.
    """
    pairs = keep(sketches.select("key", "bands").mapInArrow(_banded, "band long, key long")
                .repartition(F.shiftright("band", 20)).sortWithinPartitions("band", "key")
                .mapInArrow(_candidates, "a long, b long, head byte").groupBy("a", "b").agg(F.bit_or("head").alias("head")))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = docs.select("text").mapInArrow(_texts(key_filter(wanted)), "key long, line binary")
    found = keep(texts.join(wanted.hint("merge"), "key", "left_semi").groupBy("key").agg(F.first("line").alias("line")))
    # Stored tables, as the constraints that a checkpoint keeps for the planner multiply from round to round.
    roots = stored(connected_components(_links(pairs.select("a", "b"), found)))
    # All lines of a band's group were paired with its first one.
    members = (pairs.where("head & 1 = 1").select(F.col("a").alias("group"), F.col("b").alias("key"))
               .union(pairs.where("head & 2 = 2").select("b", "a")))
    large = members.groupBy("group").count().where(F.col("count") > WINDOW).select("group")
    groups = stored(_open_groups(members.join(large, "group", "left_semi").union(large.select("group", "group")), roots))
    while not groups.isEmpty():
        rows = groups.join(found, "key")
        sizes = groups.where(F.col("n") > FEW).select("group", "key").join(found.select("key", F.octet_length("line").alias("bytes")), "key")
        large = stored(sizes.groupBy("group").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > AT_ONCE).select("group"))
        links = (rows.join(large, "group", "left_anti").select("group", "key", "root", "line").repartition("group").sortWithinPartitions("group")
                 .mapInArrow(_compared_groups, "a long, b long"))
        parts = None
        if not large.isEmpty():
            more, parts = _split(stored(rows.join(large, "group", "left_semi")))
            links = links.union(_links(more, found))
        roots = stored(connected_components(roots.toDF("a", "b").union(links)))
        if parts is None:
            break
        groups = stored(_open_groups(parts, roots))
    return roots


def duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None,
                    keep: Callable[[DataFrame], DataFrame] = cut) -> DataFrame:
    """Which line stays for every group of similar lines.

    Lines are compared lower-cased, with white space runs as one space; they
    are equal, or similar at a Jaccard similarity of 0.8 or more over eight-byte
    shingles. Returns one row per line with any words: ``doc_id``, ``row``,
    ``line`` (from 0), ``keep_doc_id``, ``keep_line`` and ``kept``. The line of
    the smallest id stays, then the first one; null ids come last. Lines
    without words, null and empty texts give no rows. ``row`` names a column
    that tells rows apart; by default rows are numbered. ``keep`` holds on to
    intermediate tables: :func:`cut` is faster, :func:`stored` takes half the disk.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                      (F.col(row) if row else F.monotonically_increasing_id()).alias("row"))
    place = F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("doc_id"),
                     F.col("row.row").alias("row"), "line")
    with temporary_tables(docs.sparkSession):  # bands, texts and links of lines, not needed once every line has its root
        sketches = keep(ids.select(F.struct("doc_id", "row").alias("row"), "text")
                        .mapInArrow(_sketch, "row struct<doc_id: long, row: long>, line int, key long, bands array<long>"))
        roots = similar_lines(sketches, ids, keep)
        lines = stored(sketches.select("row", "line", "key"), outlives=True)
        firsts = stored(lines.groupBy("key").agg(F.min(place).alias("first")).join(roots.toDF("key", "root"), "key", "left")
                        .withColumn("root", F.coalesce("root", "key")), outlives=True)
    keeps = firsts.groupBy("root").agg(F.min("first").alias("keep"))
    return (lines.join(firsts.join(keeps, "root").select("key", "keep"), "key")
            .select("row.doc_id", "row.row", "line", F.col("keep.doc_id").alias("keep_doc_id"),
                    F.col("keep.line").alias("keep_line"),
                    ((F.col("row.row") == F.col("keep.row")) & (F.col("line") == F.col("keep.line"))).alias("kept")))


def drop_duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each group of similar lines kept once; rows whose lines all stand elsewhere go.

    Lines without words stay where they are. ``n_chars``, if present, is set anew.
    """
    kept = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    found = duplicate_lines(kept.select("row", F.col(f"doc.{doc_id}").alias("doc_id"), F.col(f"doc.{text}").alias("text")),
                            row="row", keep=stored)  # the texts themselves are on disk already
    cuts = (found.groupBy("row").agg(F.collect_list(F.when(~F.col("kept"), F.col("line"))).alias("cut"),
                                     F.bool_or("kept").alias("any")).where("size(cut) > 0"))
    lines = F.filter(F.split(F.col(f"doc.{text}"), "\n"), lambda x, i: ~F.array_contains("cut", i))
    new = F.when(F.col("cut").isNull(), F.col(f"doc.{text}")).otherwise(F.array_join(lines, "\n"))
    left = kept.join(cuts, "row", "left").where("any is null or any").withColumn("new", new)
    changed = {text: F.col("new"), "n_chars": F.char_length("new").cast("long")}
    return left.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def duplicate_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar lines among all documents."""
    return duplicate_lines(read_table(spark, tables_dir, "documents"), keep=stored)
