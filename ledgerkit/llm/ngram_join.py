"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

Shingles have a global order (by hash, very common ones last), which is cut into
fragments. Texts become candidates when they agree on a whole fragment, or on
one of their first shingles if they are short; overlaps are then counted one
fragment at a time and summed per pair.

Equal sets count as one node, and nodes already known to belong together are
not compared again, so a group of many copies costs a row per copy, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import joined_nodes
from ledgerkit.llm.filters import hash_bitmap, may_contain
from ledgerkit.llm.text import lists, mix, over_slices, per_text, shingles, words
from ledgerkit.operators.mutate import write_new_table
from ledgerkit.session import cut_lineage, output_dir

WORDS = 5
PERCENT = 80
# Sets below SHORT are found by their first shingles, which misses nothing. Longer ones use
# FRAGMENTS fragments; a pair at the very threshold agrees on none of them once in 10**9 cases.
SHORT = 256
FRAGMENTS = 48
# Fragments in which overlaps are counted, as a power of two.
PARTS = 3
COMMON = 100_000
# Bytes of the two halves of a sketch, and how many of the first similar sets share at least.
LEAST, PARITY = 32, 128
LEAST_EQUAL = 11
# Pairs compared at once.
PAIRS = 1 << 17
# Least and greatest size of the signatures' bitmap; in between it has two to four bits for each signature.
BITMAP_BITS = 26, 30


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their offsets, and a key that equal sets share."""
    hashes, first = shingles(words(texts), WORDS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    hashes, first = hashes[new], np.concatenate([[0], np.cumsum(new)])[first]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return hashes, first, mix(np.diff(sums[first]) + np.diff(first).astype(np.uint64))


def sketches(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """What tells most dissimilar sets apart, ``LEAST + PARITY`` bytes a set.

    First a byte for each of 32 fragments of another order; similar sets agree
    on most of them. Then a bit for each of 1024 fragments, whether it holds an
    odd number of shingles: two sets differ in at least as many shingles as bits.
    """
    again = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    least = np.full(texts * LEAST, ~np.uint64(0))
    np.minimum.at(least, text * LEAST + (again >> np.uint64(59)).astype(np.int64), again << np.uint64(5))
    slot = text * (8 * PARITY) + (again & np.uint64(8 * PARITY - 1)).astype(np.int64)
    odd = np.bincount(slot, minlength=texts * 8 * PARITY) & 1
    return np.hstack([(least >> np.uint64(8)).astype(np.uint8).reshape(texts, LEAST),
                      np.packbits(odd.astype(np.uint8)).reshape(texts, PARITY)])


def similar_so_far(n: np.ndarray, sketch: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of sets can be similar enough, going by size and sketch, and in how many bits they differ."""
    small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
    fits = np.flatnonzero(100 * small >= PERCENT * large)
    parity = np.ascontiguousarray(sketch[:, LEAST:]).view(np.uint64)
    differ = np.bitwise_count(parity[a[fits]] ^ parity[b[fits]]).sum(1, dtype=np.int64)
    few = (100 + PERCENT) * differ <= (100 - PERCENT) * (small + large)[fits]
    fits, differ = fits[few], differ[few]
    alike = (sketch[a[fits], :LEAST] == sketch[b[fits], :LEAST]).sum(1) >= LEAST_EQUAL
    return fits[alike], differ[alike]


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many texts hold, at most ``COMMON`` of them, sorted.

    They only take the last places of the order, so it does not matter for the
    result that shingles met once per few hundred texts are not counted.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, times = np.unique(shingle_sets(batch.column("text"))[0], return_counts=True)
        return per_text(batch, shingle=found[times > 1].view(np.int64), n=times[times > 1])

    rows = (docs.select("text").mapInArrow(over_slices(count), "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).filter("n >= 20")
            .orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def describe_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``key``, ``sketch`` and ``signatures``, of which similar sets share at least one."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first, keys = shingle_sets(batch.column("text"))
        size = np.diff(first)
        text = np.repeat(np.arange(len(size)), size)
        wanted = size >= 4
        owners, found = [], []
        # Short sets: the first shingles in the order, as many as a similar set cannot avoid.
        short = np.flatnonzero((wanted & (size < SHORT))[text])
        last = np.zeros(len(short), bool)
        if len(common):
            last = common[np.minimum(np.searchsorted(common, hashes[short]), len(common) - 1)] == hashes[short]
        short = short[np.argsort(2 * text[short] + last, kind="stable")]
        own = text[short]
        place = np.arange(len(own)) - np.searchsorted(own, own)
        head = place <= size[own] - -(-size[own] * PERCENT // 100)
        owners.append(own[head])
        found.append(mix(hashes[short[head]]))
        # Long sets: whole fragments; sets of similar size share at least one way to cut the order.
        cuts = [np.floor(np.log2(np.maximum(size, 2) * c / 2)).astype(np.int64) for c in (0.894, 1.1185)]
        for number, bits in enumerate(cuts):
            long = wanted & (size >= SHORT * PERCENT // 100)
            if number:
                long &= bits != cuts[0]
            part = (hashes >> (64 - bits[text]).astype(np.uint64)).astype(np.int64)
            inside = np.flatnonzero(long[text] & (part < FRAGMENTS))
            whole, start = np.unique(text[inside] * FRAGMENTS + part[inside], return_index=True)
            if len(whole):
                total = np.add.reduceat(mix(hashes[inside]), start)
                owners.append(whole // FRAGMENTS)
                found.append(mix(total + mix((whole % FRAGMENTS + bits[whole // FRAGMENTS] * 64).astype(np.uint64))))
        owner, signature = np.concatenate(owners), np.concatenate(found)
        order = np.lexsort((signature, owner))
        sketch = sketches(hashes, text, len(size))
        return per_text(batch, doc_id=batch.column("doc_id"), n=size.astype(np.int32), key=keys.view(np.int64), sketch=_binary(sketch),
                        signatures=lists(signature[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(size) + 1))))

    return docs.mapInArrow(over_slices(run), "doc_id long, n int, key long, sketch binary, signatures array<long>")


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def with_several(sets: DataFrame, owner: str) -> Broadcast:
    """A bitmap of the signatures that rows with different values of ``owner`` have."""
    total = sets.agg(F.sum(F.size("signatures"))).first()[0] or 0
    bits = min(max(BITMAP_BITS[0], int(total).bit_length() + 1), BITMAP_BITS[1])
    several = (sets.select(owner, F.explode("signatures").alias("signature")).groupBy("signature")
               .agg(F.min(owner).alias("least"), F.max(owner).alias("most")).filter("least <> most"))
    return hash_bitmap(several, "signature", bits)


def comparable_sets(described: DataFrame) -> DataFrame:
    """Each set once, with only those signatures that other sets have too; sets without any are left out."""
    bitmap = with_several(described, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("signatures")
            signature = column.flatten().to_numpy()
            kept = may_contain(bitmap.value, signature.view(np.uint64))
            first = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])]
            left = batch.select(["n", "key", "sketch"])
            rows = pa.RecordBatch.from_arrays([*left.columns, lists(signature[kept], first)], names=[*left.schema.names, "signatures"])
            yield rows.filter(pa.array(np.diff(first) > 0))

    return (described.select("n", "key", "sketch", "signatures")
            .mapInArrow(run, "n int, key long, sketch binary, signatures array<long>").dropDuplicates(["key"]))


def shared_signatures(sets: DataFrame, few: int | None = None) -> DataFrame:
    """A row for every signature that sets of several components have: ``signature``, ``key``, ``component``, ``n``, ``sketch``.

    With ``few``, only the first so many of a set, which are chosen alike for all sets.
    """
    bitmap = with_several(sets, "component")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("signatures")
            signature = column.flatten().to_numpy()
            own = np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy())
            kept = may_contain(bitmap.value, signature.view(np.uint64))
            signature, own = signature[kept], own[kept]
            if few:
                head = np.arange(len(own)) - np.searchsorted(own, own) < few
                signature, own = signature[head], own[head]
            if len(own):
                rows = batch.select(["key", "component", "n", "sketch"]).take(pa.array(own))
                yield pa.RecordBatch.from_arrays([pa.array(signature), *rows.columns], names=["signature", *rows.schema.names])

    return sets.mapInArrow(run, "signature long, key long, component long, n int, sketch binary")


def closest(pairs: np.ndarray) -> np.ndarray:
    """Of the pairs (a column each) of every component, the one with the least difference."""
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0], pairs[3] / pairs[2]))]
    return pairs[:, np.union1d(*(np.unique(end, return_index=True)[1] for end in pairs[4:]))]


def likely_pairs(rows: DataFrame, star: bool = False, nearest: bool = False) -> DataFrame:
    """Pairs of sets that share a signature, have different components (``ca``, ``cb``) and may be similar, some more than once.

    ``n`` is the sum of both sizes, ``differ`` is lower for sets that are more alike.

    With ``star``, each set is paired with one other per signature only; with
    ``nearest``, of a component's pairs at most the most alike leave each batch.
    """
    def partners(signature: np.ndarray, component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = np.searchsorted(signature, signature)
        if star:
            a = np.flatnonzero(component != component[first])
            yield a, first[a]
            return
        # Rows of a component are neighbours: each row meets all that follow its component.
        edge = np.append((signature[1:] != signature[:-1]) | (component[1:] != component[:-1]), True)
        after = np.flatnonzero(edge)[np.cumsum(edge) - edge] + 1
        count = np.searchsorted(signature, signature, "right") - after
        total = np.concatenate([[0], np.cumsum(count)])
        for low in range(0, int(total[-1]), PAIRS):
            pair = np.arange(low, min(low + PAIRS, int(total[-1])))
            a = np.searchsorted(total, pair, "right") - 1
            yield a, after[a] + pair - total[a]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            signature, key, n, component = (batch.column(c).to_numpy() for c in ("signature", "key", "n", "component"))
            n = n.astype(np.int64)
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, LEAST + PARITY)
            found = []
            for a, b in partners(signature, component):
                fits, differ = similar_so_far(n, sketch, a, b)
                a, b = a[fits], b[fits]
                a, b = np.where(key[a] < key[b], a, b), np.where(key[a] < key[b], b, a)
                pairs = np.stack([key[a], key[b], n[a] + n[b], differ, component[a], component[b]])
                found.append(closest(pairs) if nearest else pairs)
            pairs = np.hstack(found) if found else np.zeros((6, 0))
            if pairs.size:
                pairs = np.unique(closest(pairs) if nearest else pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["a", "b", "n", "differ", "ca", "cb"])

    among = F.xxhash64("signature", "key") if star else F.col("component")
    return (rows.repartition("signature").sortWithinPartitions("signature", among)
            .mapInArrow(run, "a long, b long, n long, differ long, ca long, cb long"))


def most_alike(pairs: DataFrame) -> DataFrame:
    """For every component, its pair with the least difference."""
    pair = F.struct((F.col("differ") / F.col("n")).alias("share"), "a", "b", "n").alias("pair")
    return (pairs.select(F.explode(F.array("ca", "cb")).alias("component"), pair)
            .groupBy("component").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b", "pair.n"))


def in_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` with the ``component`` that ``groups`` (``node``, ``component``) gives them, else their own key; stored, as it is read often."""
    return cut_lineage(sets.join(groups.withColumnRenamed("node", "key"), "key", "left")
                       .withColumn("component", F.coalesce("component", "key")))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of sorted rows, cut so that no signature lies in two; rows with a signature of their own are left out."""
    waiting = []

    def joined() -> pa.RecordBatch:
        batch = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        signature = batch.column("signature").to_numpy()
        equal = np.append(signature[1:] == signature[:-1], False)
        equal[1:] |= equal[:-1].copy()
        return batch.filter(pa.array(equal))

    for batch in batches:
        if not batch.num_rows:
            continue
        signature = batch.column("signature").to_numpy()
        cut = int(np.searchsorted(signature, signature[-1]))
        if cut or (waiting and waiting[-1].column("signature")[-1].as_py() != signature[0]):
            waiting.append(batch.slice(0, cut))
            yield joined()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield joined()


def stored_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles of all ``sets``, once each and one row a fragment: ``key``, ``part``, ``shingles``."""
    bitmap = hash_bitmap(sets, "key")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first, keys = shingle_sets(batch.column("text"))
        _, once = np.unique(keys, return_index=True)
        wanted = np.zeros(len(keys), bool)
        wanted[once] = may_contain(bitmap.value, keys[once])
        text = np.repeat(np.arange(len(keys)), np.diff(first))
        mine = np.flatnonzero(wanted[text])
        part = (hashes[mine] >> np.uint64(64 - PARTS)).astype(np.int64)
        whole, start = np.unique((text[mine] << PARTS) + part, return_index=True)
        return per_text(batch, key=keys[whole >> PARTS].view(np.int64), part=(whole & (1 << PARTS) - 1).astype(np.int32),
                        shingles=lists(hashes[mine].view(np.int64), np.append(start, len(mine))))

    return cut_lineage(docs.select("text").mapInArrow(over_slices(run), "key long, part int, shingles array<long>")
                       .dropDuplicates(["key", "part"]))


def linked(stored: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``n`` = sum of both sizes) whose sets are similar enough.

    Only sets that occur in a pair leave their task, one row a fragment; each
    fragment's overlap is counted by itself.
    """
    pairs = cut_lineage(pairs.select("a", "b", "n").distinct())
    bitmap = hash_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(bitmap.value, batch.column("key").to_numpy().view(np.uint64))))

    sets = stored.mapInArrow(run, stored.schema)
    left = pairs.join(sets.withColumnsRenamed({"key": "a", "shingles": "sa"}), "a")
    both = left.join(sets.withColumnsRenamed({"key": "b", "shingles": "sb"}), ["b", "part"])
    return (both.groupBy("a", "b", "n").agg(F.sum(F.size(F.array_intersect("sa", "sb"))).alias("common"))
            .filter(100 * F.col("common") >= PERCENT * (F.col("n") - F.col("common"))).select("a", "b"))


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest ``doc_id``
    that links lead to. NULL texts and texts without words have no shingles
    and no links.
    """
    texts = docs.select("doc_id", "text")
    described = cut_lineage(describe_sets(texts, common_shingles(texts)))
    sets = cut_lineage(comparable_sets(described))
    stored = stored_sets(texts, sets)
    near = shared_signatures(sets.withColumn("component", F.col("key")), few=6)
    groups = joined_nodes(linked(stored, likely_pairs(near, star=True)), "a", "b")
    # One link is enough to join two components, so the most alike sets are compared first and then all that are still apart.
    nearest = most_alike(likely_pairs(shared_signatures(in_groups(sets, groups)), nearest=True))
    groups = joined_nodes(groups.union(linked(stored, nearest)), "node", "component")
    links = linked(stored, likely_pairs(shared_signatures(in_groups(sets, groups))))
    groups = joined_nodes(groups.union(links), "node", "component").withColumnRenamed("node", "key")
    placed = cut_lineage(described.join(groups, "key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "key").alias("component")))
    smallest = placed.filter("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("n")).filter("n > 1")
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first of their group of near-duplicates.

    Of rows that repeat both ``doc_id`` and ``text``, one stays.
    """
    groups = cut_lineage(group_documents(docs).select("doc_id", "component_id"))
    # A written table has a known size, so that a short list of ids is sent to the texts and not the texts to the list.
    others = write_new_table(groups.filter("doc_id <> component_id").select("doc_id"), output_dir(docs.sparkSession, "near_duplicates"))
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # Only texts whose id occurs again are compared, so the others need not move.
    again = cut_lineage(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
