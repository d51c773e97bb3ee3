"""Similarity join of documents on word shingles with signatures drawn from groups of shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 3/4.  Sets of a similar size are compared inside a size band.  A band
cuts the domain of shingles into equal hash ranges, which part each set into
groups of 12 to 48 shingles or so.  If two sets are similar, so are their
shares in at least one group: were all groups less similar, the whole would be.
From each group a set draws its rarest shingles, one more than a quarter of
them, as signatures.  At most a quarter of a group is missing in a similar one,
so the rarest shingle that both hold is among these on either side.

Each signature carries the group's size and 64 parity bits: a bit tells
whether an odd number of the group's shingles fall on it.  Groups that differ
in more bits than similar ones can differ in shingles are told apart at once,
so a passage that many documents share doesn't tie them, and no link is lost.

The steps, each distributed and stored in the shared scratch folder:

1. One scan gives each document's set size and set hash, and a table of
   shingle frequencies of fixed size.  Equal sets are one class from here on.
2. A second scan emits signatures.  Sets that share one and may agree in its
   group are tied, and ties give families; similar sets are always in one.
3. Families are compared exactly, in blocks of a bounded number of shingles:
   inverted lists count the common shingles of all pairs of a block at once, and only
   links that join something are returned.  Links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.operators.reachability import components
from hirebook.llm.steps import store_step
from hirebook.llm.textscan import Scanner, mix, ragged, shingle_sets, small_batches, text_chunks
from hirebook.session import new_workspace, shuffle_partitions

FREQUENCY_SLOTS = 1 << 24  # one byte each where they are looked up
_SLICES = 16
SHORT_LIST = 16
LONG_LIST = 1 << 15
MANY = 255  # stands for all larger group sizes
WANTED_SLOTS = 1 << 23
BLOCK = 3 << 19
_FLUSH = 1 << 19
_FLUSH_SETS = 1 << 15  # so that they count in 16 bits


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit identity of a set of shingles."""
    return int((mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and hash of every set, then this task's shingle frequencies in slices."""
    scanner, seen = Scanner(), np.zeros(FREQUENCY_SLOTS, np.uint32)
    for rows, data, offsets in text_chunks(batches, "text"):
        sizes, hashes, slots = [], [], []
        for own in shingle_sets(scanner, data, offsets, width):
            sizes.append(len(own))
            hashes.append(set_hash(own) if len(own) else None)
            slots.append((own & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64))
        np.add.at(seen, np.concatenate(slots), np.uint32(1))
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [rows.column(rows.schema.get_field_index("doc_id")), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "n_shingles", "set_id", "slice", "seen"])
    parts = [pa.compress(_planes(p), "zstd", asbytes=True) for p in np.split(seen, _SLICES)] if seen.any() else []
    n = len(parts)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64())] * 3 + [pa.array(range(n), pa.int32()), pa.array(parts, pa.binary())],
        ["doc_id", "n_shingles", "set_id", "slice", "seen"])


def _planes(values: np.ndarray) -> bytes:
    """The bytes of numbers with like bytes together, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(raw: pa.Buffer | bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _level(count: np.ndarray) -> np.ndarray:
    """A count as one byte, in steps of an eighth of a doubling."""
    return np.minimum(np.rint(8 * np.log2(1.0 + count)), 255).astype(np.uint8)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequencies of each slice over all tasks, as levels."""
    size = FREQUENCY_SLOTS // _SLICES
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, seen in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = _from_planes(pa.decompress(seen.as_buffer(), 4 * size, "zstd"), np.uint32)
            total[k] = total.get(k, 0) + own.astype(np.uint64)
    yield pa.RecordBatch.from_pydict({
        "slice": pa.array(list(total), pa.int32()),
        "seen": pa.array([_level(v).tobytes() for v in total.values()], pa.binary())})


def _print_of(own: np.ndarray) -> bytes:
    """A sorted set as the differences between its shingles."""
    return _planes(np.diff(own, prepend=np.uint64(0)))


def _read_print(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_from_planes(packed.as_buffer(), np.uint64), dtype=np.uint64)


def signatures(own: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of one non-empty sorted shingle set, each with the parity bits and the size of its group."""
    size, out = len(own), []
    rarity = seen[(own & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(32)
    low = 1
    while 4 * low <= size:
        low *= 4
    for floor in (low, 4 * low):
        if floor > 4 * size // 3:
            break
        group = ((own >> np.uint64(32)) * np.uint64(max(1, floor // 12))) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        held = np.diff(np.append(first, size))
        bits = np.bitwise_xor.reduceat(np.uint64(1) << ((own >> np.uint64(24)) & np.uint64(63)), first)
        name = mix(own + np.uint64(floor))
        order = np.argsort((group << np.uint64(40)) | rarity | (name >> np.uint64(32)), kind="stable")
        drawn = held // 4 + 1
        out.append((name[order[ragged(first, drawn)]], np.repeat(bits, drawn), np.repeat(np.minimum(held, MANY), drawn).astype(np.uint8)))
    names, bits, held = zip(*out)
    return np.concatenate(names), np.concatenate(bits), np.concatenate(held)


def _may_agree(bits: np.ndarray, held: np.ndarray, other_bits: np.ndarray, other_held: np.ndarray) -> np.ndarray:
    """False where two groups surely have a similarity below 3/4."""
    one, other = held.astype(np.int16), other_held.astype(np.int16)
    differ = np.bitwise_count(bits ^ other_bits).astype(np.int16)
    fits = (7 * differ <= one + other) & (4 * np.minimum(one, other) >= 3 * np.maximum(one, other))
    return fits | (np.maximum(one, other) == MANY)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of rows that are equal in all keys."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(new)))


def _fold(sigs: np.ndarray, bits: np.ndarray, held: np.ndarray, ids: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """One set for all that are alike in signature, bits and size of the group, in order; and ties from it to the others."""
    order = np.argsort(sigs)
    start, length = _runs(sigs[order])
    shared = ragged(start[length > 1], length[length > 1])  # few signatures are, and only these need a full sort
    some = order[shared]
    order[shared] = some[np.lexsort((ids[some], held[some], bits[some], sigs[some]))]
    sigs, bits, held, ids = sigs[order], bits[order], held[order], ids[order]
    start, length = _runs(sigs, bits, held)
    ties = np.stack((np.repeat(ids[start], length - 1), ids[ragged(start + 1, length - 1)]), 1)
    return (sigs[start], bits[start], held[start], ids[start]), np.unique(ties, axis=0)


def _ties(sigs: np.ndarray, bits: np.ndarray, held: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Ties that connect the sets that share a signature and may agree in its group."""
    (sigs, bits, held, ids), alike = _fold(sigs, bits, held, ids)
    start, length = _runs(sigs)
    found = [alike]
    short = (length > 1) & (length <= SHORT_LIST)
    at = ragged(start[short], length[short])
    end = np.repeat((start + length)[short], length[short])
    for step in range(1, SHORT_LIST):
        inside = at + step < end
        at, end = at[inside], end[inside]
        near = at[_may_agree(bits[at], held[at], bits[at + step], held[at + step])]
        found.append(np.stack((ids[near], ids[near + step]), 1))
    for a, n in zip(start[length > SHORT_LIST], length[length > SHORT_LIST]):
        if n > LONG_LIST:  # all in one family, which the exact comparison sorts out
            found.append(np.stack((np.full(n - 1, ids[a]), ids[a + 1 : a + n]), 1))
            continue
        rest, reached = np.arange(a, a + n), []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            x = reached.pop()
            near = _may_agree(bits[x], held[x], bits[rest], held[rest])
            if near.any():
                found.append(np.stack((np.full(near.sum(), ids[x]), ids[rest[near]]), 1))
                reached += rest[near].tolist()
                rest = rest[~near]
    return np.unique(np.concatenate(found), axis=0)


def _emit(batches: Iterator[pa.RecordBatch], width: int, seen: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Signatures by target partition; sets of this task that are alike in a group send one signature for all."""
    scanner, known, drawn, ids, size = Scanner(), set(), [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        of = np.repeat(np.array(ids, np.int64), [len(x[0]) for x in drawn])
        (sigs, bits, held, of), ties = _fold(*(np.concatenate(x) for x in zip(*drawn)), of)
        part = ((sigs >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cut = np.searchsorted(part, np.arange(parts + 1))
        rows = []
        for p, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
            if a < b:
                own, at = np.unique(of[a:b], return_inverse=True)
                rows.append((p, sigs[a:b].astype(np.uint32).tobytes(), bits[a:b].tobytes(), held[a:b].tobytes(),
                             at.astype(np.uint16).tobytes(), own.tobytes(), b""))
        rows += [(i, b"", b"", b"", b"", b"", x.tobytes()) for i, x in enumerate(np.array_split(ties, parts)) if len(x)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 6)],
                                         ["part", "sigs", "bits", "held", "at", "ids", "ties"])

    for _, data, offsets in text_chunks(batches, "text"):
        for own in shingle_sets(scanner, data, offsets, width):
            if len(own) and (name := set_hash(own)) not in known:
                known.add(name)
                drawn.append(signatures(own, seen))
                ids.append(name)
                size += len(drawn[-1][0])
            if size >= _FLUSH or len(ids) == _FLUSH_SETS:
                yield from flush()
                drawn, ids, size = [], [], 0
        if len(known) > 1 << 20:
            known.clear()
    if drawn:
        yield from flush()


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between the sets of one partition of signatures."""
    kinds = (np.uint32, np.uint64, np.uint8, np.int64)
    columns, ties = [[np.zeros(0, k)] for k in kinds], [np.zeros((0, 2), np.int64)]
    for batch in batches:
        for *drawn, at, ids, x in zip(*(batch.column(k) for k in range(1, 7))):
            for column, kind, values in zip(columns, kinds, drawn):
                column.append(np.frombuffer(values.as_buffer(), kind))
            columns[3].append(np.frombuffer(ids.as_buffer(), np.int64)[np.frombuffer(at.as_buffer(), np.uint16)])
            ties.append(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2))
    ties = np.unique(np.concatenate([*ties, _ties(*(np.concatenate(c) for c in columns))]), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(ties[:, 0]), pa.array(ties[:, 1])], ["u", "v"])


def _prints(batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of the texts whose slot is wanted."""
    scanner = Scanner()
    for batch in batches:
        batch = batch.filter(pa.array(wanted[batch.column(1).to_numpy()]))
        for _, data, offsets in text_chunks(iter([batch]), "text"):
            sets = [(set_hash(own), _print_of(own)) for own in shingle_sets(scanner, data, offsets, width) if len(own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in sets], pa.int64()), pa.array([x[1] for x in sets], pa.binary())], ["set_id", "shingles"])


def _compare(group: pa.Table) -> pa.Table:
    """Links inside one group of sets, as few as keep the linked sets connected.

    A group is one block of a family (i = j), where all sets are compared, or
    two blocks, where each set of block i is compared with those of block j.
    """
    ids, block, i, j = (group.column(c).to_numpy() for c in ("set_id", "block", "i", "j"))
    sets = [_read_print(x) for x in group.column("shingles")]
    size = np.array([len(x) for x in sets])
    name, code = np.unique(np.concatenate(sets), return_inverse=True)
    del sets
    code, start = code.astype(np.int32), np.cumsum(size) - size
    holder = np.repeat(np.arange(len(size), dtype=np.int32), size)
    across = i[0] != j[0]
    listed = (block == j[0])[holder] if across else np.ones(len(holder), bool)
    order = np.flatnonzero(listed)[np.argsort(code[listed], kind="stable")]
    posting, found = holder[order], np.bincount(code[listed], minlength=len(name))
    first = np.cumsum(found) - found
    part, links = np.arange(len(size)), []
    for x in np.flatnonzero(block == i[0]) if across else range(len(size)):
        own = code[start[x] : start[x] + size[x]]
        common = np.bincount(posting[ragged(first[own], found[own])], minlength=len(size))
        near = np.flatnonzero((100 * common >= 75 * (size[x] + size - common)) & (part != part[x]))
        joined, at = np.unique(part[near], return_index=True)
        if len(joined):
            links += [(ids[x], ids[y]) for y in near[at]]
            part[np.isin(part, joined)] = part[x]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def similar_documents(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has an integer ``doc_id`` and ``text``.  Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; a text of
    fewer than ``width`` words has its whole sequence as its one shingle.
    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  A text that is null or without words has no shingles and
    forms a component of its own.  Rows that share a doc_id are treated as
    documents of their own; a null doc_id stays null unless its text is
    linked to others.
    """
    spark = docs.sparkSession
    ws = new_workspace(spark, "similar")
    docs = small_batches(docs).select(F.col("doc_id").cast("bigint"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return store_step(df, f"{ws}/{name}")

    scanned = stored(docs.mapInArrow(
        lambda b: _sets(b, width), "doc_id bigint, n_shingles bigint, set_id bigint, slice int, seen binary"), "sets")
    sets = scanned.where("slice IS NULL").select("doc_id", "n_shingles", "set_id")
    slices = scanned.where("slice IS NOT NULL").select("slice", "seen").repartition(_SLICES, "slice")
    seen = np.zeros((_SLICES, FREQUENCY_SLOTS // _SLICES), np.uint8)
    for row in slices.mapInArrow(_sum_slices, "slice int, seen binary").collect():
        seen[row.slice] = np.frombuffer(row.seen, np.uint8)
    frequency = spark.sparkContext.broadcast(seen.reshape(-1))  # FREQUENCY_SLOTS bytes, whatever the input

    parts = shuffle_partitions(spark)
    emitted = docs.select("text").mapInArrow(
        lambda b: _emit(b, width, frequency.value, parts), "part int, sigs binary, bits binary, held binary, at binary, ids binary, ties binary")
    found = emitted.repartitionById(parts, "part").mapInArrow(_pair_up, "u bigint, v bigint")
    family = stored(components(found, f"{ws}/family-steps").withColumnsRenamed({"vertex": "set_id", "root": "family"}), "families")

    # Small families share a block of about BLOCK shingles.  A large one is cut by size class, then by
    # hash; linked sets lie in the same or in neighbouring size classes, so only those blocks meet.
    named = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    named = stored(named, "classes")
    size_class = F.floor(F.log(F.col("n")) / F.log(F.lit(1.34))).cast("bigint")
    members = stored(family.join(named, "set_id").withColumn("size_class", size_class), "members")
    blocks = members.groupBy("family", "size_class").agg(F.sum("n").alias("n")).groupBy("family").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("size_class", F.ceil(F.col("n") / BLOCK).alias("blocks")))).alias("blocks"))
    shared = 1 + (members.agg(F.sum("n")).first()[0] or 0) // BLOCK

    def units(step: int) -> Column:
        c = F.col("size_class") + step
        n = F.coalesce(F.try_element_at("blocks", c), F.lit(0).cast("bigint"))
        return F.when(n > 0, F.transform(F.sequence(F.lit(1).cast("bigint"), n), lambda o: c * 2**32 + o)).otherwise(F.array().cast("array<bigint>"))

    own = F.col("size_class") * 2**32 + F.pmod(F.xxhash64("set_id"), F.try_element_at("blocks", F.col("size_class"))) + 1
    large = F.col("total") > BLOCK
    alone = F.array(F.lit(0).cast("bigint"))
    members = stored(members.join(stored(blocks, "blocks"), "family").select(
        "set_id", "doc_id", large.alias("large"),
        F.when(large, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared))).alias("meeting"),
        F.when(large, own).otherwise(F.lit(0)).cast("bigint").alias("block"),
        F.when(large, F.concat(units(-1), units(0), units(1))).otherwise(alone).alias("others"),
    ).withColumn("meets", F.transform("others", lambda o: F.struct(F.least(o, F.col("block")).alias("i"), F.greatest(o, F.col("block")).alias("j")))
    ).drop("others"), "members-in-blocks")

    # A bitmap of fixed size, whatever the input, marks the documents that stand for these sets, so that
    # the third scan only carries on the texts it marks.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_SLOTS))
    marks = (
        members.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket"))  # bitmaps count from 1
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits"))
    )
    wanted = np.zeros(WANTED_SLOTS, bool)
    for row in marks.where("bucket IS NOT NULL").collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        wanted[(row.bucket - 1) * len(bits) + np.flatnonzero(bits)] = True
    marked = spark.sparkContext.broadcast(wanted)
    prints = docs.where("doc_id IS NOT NULL").select("text", slot.cast("int").alias("slot")).mapInArrow(
        lambda b: _prints(b, width, marked.value), "set_id bigint, shingles binary")

    met = prints.join(members, "set_id").select("set_id", "shingles", "block", "large", "meeting", F.inline("meets"))
    links = stored(met.groupBy("large", "meeting", "i", "j").applyInArrow(_compare, "a bigint, b bigint"), "links")
    u, v = (named.select(F.col("set_id").alias(k), F.col("doc_id").alias(d)) for k, d in (("a", "u"), ("b", "v")))
    roots = components(links.join(u, "a").join(v, "b").select("u", "v"), f"{ws}/component-steps")
    roots = stored(named.join(roots, F.col("doc_id") == F.col("vertex"), "left").select(
        F.col("set_id").alias("class_id"), F.coalesce("root", "doc_id").alias("component_id")), "components")
    return sets.join(roots, sets.set_id == roots.class_id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
