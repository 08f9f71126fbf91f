"""Near-duplicate documents: exact Jaccard join of their word n-gram sets by parity sketches.

Two sets that are similar enough differ in few n-grams.  The n-grams of a set are dealt into more parts than
such a difference can touch, and each part is folded into one number by XOR, so similar sets agree in at least
one non-empty part (pigeonhole).  The number of parts follows from a band of set sizes.

Sets that agree in a part are compared by bit sketches, in which every n-gram flips one bit: the Hamming distance of
two sketches never exceeds the true difference.  Sketches grow with their sets, and a longer one is folded to the
length of a shorter one.  Sets that this connects form a family, and only within families the
sets themselves are compared, so no link is lost and none is invented.  Both comparisons run over sorted rows in
blocks of bounded size, which return links as a forest and never all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import discard, stored
from tidemark.llm.text_arrays import TextSlice, mixed, ngram_hashes, run_hashes, text_slices

#: N-grams are compared by hashes of so many bits, which leaves room for the document's number above them.
HASH_BITS = 47
#: Bits of the shortest sketches; longer ones have the next power of two below the size of their set.
SKETCH_BITS = 512
#: Part keys have 48 bits, which shuffle smaller; a chance agreement costs one comparison of sketches.
KEY_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)
#: Rows and bytes of sketches or n-grams from which a block is closed where a family ends; at twice that it is closed anywhere.
#: Every two blocks of a family are sent to one task, so what is shuffled for a large family falls with the size of a block.
BLOCK_ROWS = 8192
BLOCK_BYTES = 3 << 23
_BAND_GROWTH = 1.5


def ngram_sets(part: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document of a slice, sorted, and where each document's begin.

    A document with fewer words has its whole sequence as its one n-gram, one without words has none.
    """
    hashes = part.word_hashes(fold_case=True)
    bounds = part.bounds(part.words[0])
    doc = np.repeat(np.arange(len(part)), np.diff(bounds))
    at, grams = ngram_hashes(hashes, bounds, words)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
    owner = np.concatenate([doc[at], short]).astype(np.uint64)
    grams = np.concatenate([grams, run_hashes(hashes, bounds[short], bounds[short + 1])])
    keyed = np.unique(owner << np.uint64(HASH_BITS) | grams >> np.uint64(64 - HASH_BITS))
    first = np.searchsorted(keyed, np.arange(len(part) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keyed & np.uint64((1 << HASH_BITS) - 1), first


def set_codes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    total = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mixed(grams + np.uint64(1)), out=total[1:])
    return mixed(np.diff(total[first]) + np.diff(first).astype(np.uint64)).view(np.int64)


def _band(size: int) -> tuple[int, int]:
    """Number and largest set size of the band that holds a size."""
    band, top = 0, 1
    while top < size:
        band, top = band + 1, max(top + 1, int(top * _BAND_GROWTH))
    return band, top


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The parts of one set as keys, in its own band and in that of the smallest set it can be linked with."""
    out = []
    for band, top in {_band(len(grams)), _band(-(-percent * len(grams) // 100))}:
        touched = (100 - percent) * top // percent
        if not touched:
            continue
        spare = 2 + touched // 40
        parts = touched + 1 + spare
        part = (grams >> np.uint64(8)) * np.uint64(parts) >> np.uint64(HASH_BITS - 8)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        number, folded = part[starts], np.bitwise_xor.reduceat(mixed(grams + np.uint64(1)), starts)
        extra = spare - (parts - len(starts))
        if extra < 0:
            # With more empty parts than are spare, these count as parts to agree in, too.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), number)
            number, folded = np.append(number, empty), np.append(folded, np.zeros(len(empty), dtype=np.uint64))
        keys = np.sort(mixed(folded ^ mixed(number + np.uint64(band << 40) + np.uint64(1))) & KEY_MASK)
        # Similar sets agree in more parts than are extra, so each can do without that many of its last keys.
        out.append(keys[: len(keys) - max(0, extra)])
    return np.concatenate(out or [np.zeros(0, dtype=np.uint64)]).view(np.int64)


def _sketch_words(size: np.ndarray) -> np.ndarray:
    """64-bit words in the sketch of a set of so many n-grams."""
    return 1 << np.frexp(np.maximum(size, SKETCH_BITS).astype(np.float64))[1].astype(np.int64) - 7


def _sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sketches of all sets in a row, each bit the parity of the n-grams that fall on it."""
    size = np.diff(first)
    bits = 64 * _sketch_words(size)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, size) + (mixed(grams) & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


_LINKS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
_BLOCK = pa.schema([*((x, pa.int64()) for x in ("block", "first_family", "last_family", "first_size", "last_size")),
                    *((x, pa.list_(pa.int64())) for x in ("families", "reps", "sizes")), ("content", pa.binary()), ("links", _LINKS)])
_BLOCK_DDL = ("block bigint, first_family bigint, last_family bigint, first_size bigint, last_size bigint, families array<bigint>, "
              "reps array<bigint>, sizes array<bigint>, content binary, links array<struct<a:bigint,b:bigint>>")


@dataclass
class _Rows:
    """Sets in the order of (family, size); ``content`` holds all their n-grams in a row, or only their sketches."""

    family: np.ndarray
    rep: np.ndarray
    size: np.ndarray
    content: np.ndarray
    whole: bool

    def __len__(self) -> int:
        return len(self.rep)

    @cached_property
    def words(self) -> np.ndarray:
        return _sketch_words(self.size)

    @cached_property
    def first(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size if self.whole else self.words)])

    @cached_property
    def _sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """All sketches in a row, and where each begins."""
        return _sketches(self.content, self.first) if self.whole else self.content, np.cumsum(self.words) - self.words

    @cached_property
    def _folded(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {}

    def folded(self, words: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Sketches of ``words`` to ``longest`` words, all cut to ``words`` by XOR, and the line of each row among them."""
        if words not in self._folded:
            content, starts = self._sketch
            line, lines, n = np.zeros(len(self), dtype=np.int64), [], 0
            length = words
            while length <= longest:
                rows = np.flatnonzero(self.words == length)
                line[rows] = n + np.arange(len(rows))
                long = content[starts[rows][:, None] + np.arange(length)]
                lines.append(np.bitwise_xor.reduce(long.reshape(len(rows), length // words, words), axis=1))
                length, n = 2 * length, n + len(rows)
            self._folded[words] = np.concatenate(lines), line
        return self._folded[words]

    def near(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether sizes and sketches of the rows i and j leave room for a similarity of ``percent``."""
        x, y = self.size[i], self.size[j]
        near = 100 * np.minimum(x, y) >= percent * np.maximum(x, y)
        words = np.minimum(self.words[i], self.words[j])
        for n in np.unique(words[near]).tolist():
            at = np.flatnonzero(near & (words == n))
            sketch, line = self.folded(n, n * (2 ** (100 // percent)))
            distance = np.bitwise_count(sketch[line[i[at]]] ^ sketch[line[j[at]]]).sum(axis=1, dtype=np.int64)
            # |X ^ Y| <= (100 - t) / (100 + t) * (|X| + |Y|) for a similarity of t percent.
            near[at] = (100 + percent) * distance <= (100 - percent) * (x + y)[at]
        return near

    def set(self, i: int) -> np.ndarray:
        return self.content[self.first[i] : self.first[i + 1]]

    def cut(self, start: int, end: int) -> _Rows:
        return _Rows(self.family[start:end], self.rep[start:end], self.size[start:end],
                     self.content[self.first[start] : self.first[end]], self.whole)

    def __add__(self, other: _Rows) -> _Rows:
        return _Rows(*(np.concatenate([getattr(self, x), getattr(other, x)]) for x in ("family", "rep", "size", "content")), self.whole)


def _links(rows: _Rows, percent: int, split: int = 0, known: np.ndarray | None = None) -> np.ndarray:
    """Links (a, b) between rows of one family, as a forest: none within what earlier links connect.

    With ``split`` only rows before it are compared with rows from it on; ``known`` are links found before.
    Rows with whole sets are linked by their similarity, others where their sketches do not rule it out.
    """
    names, member = np.unique(rows.rep, return_inverse=True)
    label = np.arange(len(names))
    found: list[tuple[int, int]] = []

    def connect(x: int, y: int) -> bool:
        if label[x] == label[y]:
            return False
        label[label == label[y]] = label[x]
        return True

    for a, b in () if known is None else np.searchsorted(names, known):
        connect(a, b)
    starts = np.flatnonzero(np.append(True, rows.family[1:] != rows.family[:-1]))
    ends = np.append(starts[1:], len(rows))
    if not rows.whole and not split:
        # Most families have few rows: compare neighbours of all families at once.
        steps = 4
        for step in range(1, steps + 1):
            i = np.flatnonzero(rows.family[step:] == rows.family[:-step])
            i = i[label[member[i]] != label[member[i + step]]]
            i = i[rows.near(i, i + step, percent)]
            for x, y in np.unique(np.stack([member[i], member[i + step]], axis=1), axis=0):
                if connect(x, y):
                    found.append((names[x], names[y]))
        larger = ends - starts > steps + 1
        starts, ends = starts[larger], ends[larger]
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        for i in range(start, min(end, split or end)):
            own = label[member[max(i + 1, split) : end]]
            j = np.flatnonzero(own != label[member[i]]) + max(i + 1, split)
            if not len(j):
                if not split and (label[member[i:end]] == label[member[i]]).all():
                    break
                continue
            for k in j[rows.near(np.full(len(j), i), j, percent)].tolist():
                if label[member[i]] == label[member[k]]:
                    continue
                if rows.whole:
                    common = len(np.intersect1d(rows.set(i), rows.set(k), assume_unique=True))
                    if 100 * common < percent * (rows.size[i] + rows.size[k] - common):
                        continue
                connect(member[i], member[k])
                found.append((rows.rep[i], rows.rep[k]))
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def _as_structs(links: np.ndarray) -> list[dict]:
    return [{"a": a, "b": b} for a, b in links.tolist()]


def _signed(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                grams, first = ngram_sets(part, words)
                rows = batch.slice(part.first, len(part))
                sketches = [x.tobytes() for x in np.split(_sketches(grams, first), np.cumsum(_sketch_words(np.diff(first)))[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["text_key"], pa.array(np.diff(first)), pa.array(set_codes(grams, first)), pa.array(sketches, pa.binary())],
                    ["id", "text_key", "n_shingles", "code", "sketch"])

    return sign


def _keyed(words: int, percent: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch["text"]):
                grams, first = ngram_sets(part, words)
                found, codes = [], []
                for i, code in enumerate(set_codes(grams, first).tolist()):
                    if first[i] < first[i + 1] and code not in seen:
                        seen.add(code)
                        found.append(part_keys(grams[first[i] : first[i + 1]], percent))
                        codes.append(np.full(len(found[-1]), code >> 16 & (1 << 48) - 1))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(codes))], ["key", "short_code"])

    return keys


def _blocked(words: int, percent: int):
    """Cut rows sorted by (family, size) into blocks, link the rows within each, and keep those that other blocks may continue."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Rows]:
        for batch in batches:
            family, rep = (batch[x].to_numpy(zero_copy_only=False) for x in ("family", "rep"))
            # Repeated rows lie side by side.
            batch = batch.filter(pa.array(np.append(True, (family[1:] != family[:-1]) | (rep[1:] != rep[:-1]))))
            family, rep, size = (batch[x].to_numpy(zero_copy_only=False) for x in ("family", "rep", "n"))
            if "sketch" in batch.schema.names:
                yield _Rows(family, rep, size, np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype="<u8"), False)
                continue
            for part in text_slices(batch["text"]):
                grams, first = ngram_sets(part, words)
                at = slice(part.first, part.first + len(part))
                yield _Rows(family[at], rep[at], np.diff(first), grams, True)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        continues = True

        def block(rows: _Rows, continued: bool) -> pa.RecordBatch:
            nonlocal number, continues
            number += 1
            links = _links(rows, percent)
            # Only the first and the last family can have rows in other blocks, and only where no block ended between them.
            head = int(np.searchsorted(rows.family, rows.family[0], "right")) if continues else 0
            tail = max(head, int(np.searchsorted(rows.family, rows.family[-1], "left"))) if continued else len(rows)
            continues = continued
            ends = rows.cut(0, head) + rows.cut(tail, len(rows))
            return pa.RecordBatch.from_pylist([{
                "block": number, "first_family": rows.family[0], "last_family": rows.family[-1], "first_size": rows.size[0],
                "last_size": rows.size[-1], "families": ends.family, "reps": ends.rep, "sizes": ends.size,
                "content": ends.content.astype("<u8").tobytes(), "links": _as_structs(links)}], _BLOCK)

        held: list[_Rows] = []
        n = size = 0
        for rows in read(batches):
            held.append(rows)
            n, size = n + len(rows), size + rows.content.nbytes
            if n < BLOCK_ROWS and size < BLOCK_BYTES:
                continue
            rows = sum(held[1:], held[0])
            while True:
                full = max(1, min(BLOCK_ROWS, int(np.searchsorted(rows.first, BLOCK_BYTES // 8, "right")) - 1))
                if len(rows) <= full:
                    break
                last = int(np.searchsorted(rows.family, rows.family[full], "left"))
                end = last or full
                if not last and len(rows) < 2 * full:
                    break
                yield block(rows.cut(0, end), not last)
                rows = rows.cut(end, len(rows))
            held, n, size = [rows], len(rows), rows.content.nbytes
        if n:
            yield block(sum(held[1:], held[0]), True)

    return blocks


def _compared(percent: int, whole: bool):
    """Link the rows of two blocks with each other, in the last family of one, which is the first of the other."""

    def compare(sides: pa.Table) -> pa.Table:
        rows, known = [], []
        for side in sides.sort_by("block").to_pylist():
            family, rep, size = (np.array(side[x], dtype=np.int64) for x in ("families", "reps", "sizes"))
            every = _Rows(family, rep, size, np.frombuffer(side["content"], dtype="<u8"), whole)
            shared = side["first_family"] if rows else side["last_family"]
            rows.append(every.cut(int(np.searchsorted(family, shared, "left")), int(np.searchsorted(family, shared, "right"))))
            known += [(x["a"], x["b"]) for x in side["links"]]
        both = rows[0] + rows[1]
        known = np.array(known, dtype=np.int64).reshape(-1, 2)
        links = _links(both, percent, len(rows[0]), known[np.isin(known, both.rep).all(axis=1)])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return compare


def _linked(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the rows (family, n, rep and text or sketch) of each family; large families span blocks."""
    whole = "text" in rows.columns
    ordered = rows.repartitionByRange("family", "n", "rep").sortWithinPartitions("family", "n", "rep")
    blocks = stored(ordered.mapInArrow(_blocked(words, percent), _BLOCK_DDL), "blocks")

    # Blocks follow the order of families and sizes, so two of them share at most the last family of one and the
    # first of the other, and only where its sizes are near enough there is something to compare.
    spans = blocks.select("block", "first_family", "last_family", "first_size", "last_size")
    a, b = (spans.select(*(F.col(c).alias(f"{c}_{side}") for c in spans.columns)) for side in "ab")
    across = a.join(b, (F.col("last_family_a") == F.col("first_family_b")) & (F.col("block_a") < F.col("block_b"))
                    & (100 * F.col("last_size_a") >= percent * F.col("first_size_b"))).select("block_a", "block_b")
    sides = across.withColumn("block", F.explode(F.array("block_a", "block_b")))
    between = sides.join(blocks, "block").groupBy("block_a", "block_b").applyInArrow(_compared(percent, whole), "a bigint, b bigint")
    links = stored(blocks.select(F.inline("links")).union(between), "links")
    discard(blocks)
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row of ``docs`` its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` percent.  Words are separated by white space, A-Z case aside.  Documents without words, and
    rows without an id, are linked with nothing; ids are whole numbers, and rows that share one are one document.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    signed = stored(rows.mapInArrow(_signed(words), "id bigint, text_key bigint, n_shingles bigint, code bigint, sketch binary"), "shingle-sets")
    sets = signed.where("id is not null and n_shingles > 0").groupBy("code").agg(
        F.min(F.struct("id", "text_key", F.col("n_shingles").alias("n"), "sketch")).alias("kept")).select("code", "kept.*")

    keys = rows.where("id is not null").select("text").mapInArrow(_keyed(words, percent), "key bigint, short_code bigint")
    of_key = Window.partitionBy("key")
    shared = keys.withColumn("alone", F.min("short_code").over(of_key) == F.max("short_code").over(of_key)).where("not alone")
    shared = stored(shared.select("key", "short_code").distinct(), "part-keys")
    # Similar sets agree in many parts: one of the keys with the same members is enough.
    members = shared.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("short_code"), 24)).alias("sum"),
                                        F.bit_xor(F.xxhash64("short_code")).alias("xor"))
    shared = shared.join(members.groupBy("n", "sum", "xor").agg(F.min("key").alias("key")).select("key"), "key")
    sketches = sets.withColumn("short_code", F.shiftrightunsigned("code", 16))
    alike = _linked(shared.join(sketches, "short_code").select(F.col("key").alias("family"), "n", F.col("code").alias("rep"), "sketch"),
                    words, percent)
    families = connected_components(alike).select(F.col("node").alias("code"), F.col("component").alias("family"))

    members = sets.join(families, "code").select("id", "text_key", "n", "family")
    content = rows.join(members, ["id", "text_key"])
    links = _linked(content.select("family", "n", F.col("id").alias("rep"), "text"), words, percent)

    components = connected_components(links).withColumnRenamed("node", "id")
    of_set = sets.join(components, "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return signed.join(of_set, "code", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
