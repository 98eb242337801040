"""Documents linked by the Jaccard similarity of their word shingles, through parity sketches.

A set's sketch has k + 1 words, where k is the largest symmetric difference that two linked sets of its size
band can have. Each shingle's hash is XORed into one word, so a shingle that only one of two sets holds changes
one word: the number of differing words never exceeds the symmetric difference, and two linked sets agree in a
word at least. Sets that agree in a word are candidates, and candidates are verified on their shingles.

Shingles that very many sets hold, as those of a common passage do, are left out of the sketches: that never
adds a difference, and it keeps texts apart that share nothing else. Sets made mostly of such shingles, as in
large groups of near copies, are sketched a second time with all of them.

Candidates that hang together are verified as one block, if it is small. A larger group is first verified as stars,
each set beside the one that it shares most sketch words with; that joins near copies at a cost in proportion to their
number. Only what is still apart after that, and shares words, is then compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.llm.rows import packed, unpacked
from tenderscope.llm.shingles import mixed, shingle_sets
from tenderscope.operators.components import connected_components
from tenderscope.sources.tables import read_table

SIMILAR_PERCENT = 75

#: Sketch words joined for a set. A sketch with more words takes part with this many, a shorter one is drawn
#: anew with other hashes until there are as many. Two sets at exactly the threshold agree in about a third of
#: them, so the chance that they agree in none is below 1e-11; if half of their shingles are common and left out,
#: and they differ only in the other half, it is below 1e-6. It falls steeply as sets grow more similar.
JOINED_WORDS = 64

#: A shingle counts as common from this many sets on. At most `MAX_COMMON` are left out of sketches, the most
#: frequent ones; which ones they are changes the work, never the result.
COMMON_SETS = 32
MAX_COMMON = 1 << 20

WORDS_PER_BUCKET = 1 << 20
#: Sets, and bytes of their texts, that are verified together.
BLOCK_SETS = 2048
BLOCK_BYTES = 16_000_000
BATCH_SHINGLES = 2_000_000
#: Texts are looked up through a filter of 2**25 bits at most, which is sent around.
FILTER_BITS = 25


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with their shingle sets, of a bounded number of bytes each."""
    for batch in batches:
        sizes = np.cumsum([0, *(v or 0 for v in pc.binary_length(batch.column("text")).to_pylist())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + 4 * BATCH_SHINGLES)))
            part = batch.slice(start, end - start)
            yield part, shingle_sets(part.column("text"))
            start = end


def set_hash(shingles: np.ndarray) -> int:
    """A number that stands for a set of shingles."""
    return int(mixed(np.array([np.bitwise_xor.reduce(shingles) ^ mixed(shingles.sum(keepdims=True))[0]])).view(np.int64)[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its set, and one for each shingle that several sets of the task hold."""
    names = ["id", "text_hash", "bytes", "n_shingles", "node", "shingle", "sets"]
    held: list[np.ndarray] = []
    seen: set[int] = set()

    def frequent() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        values, counts = values[counts > 1], counts[counts > 1]
        none = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, none, none, pa.array(values.view(np.int64)), pa.array(counts)], names)

    size = 0
    for part, sets in _texts(batches):
        nodes = [set_hash(s) if len(s) else None for s in sets]
        none = pa.nulls(len(sets), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("text_hash"), pc.binary_length(part.column("text")).cast(pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), none, none], names)
        for node, shingles in zip(nodes, sets):
            if node is not None and node not in seen:
                seen.add(node)
                held.append(shingles)
                size += len(shingles)
        if size > 4 * BATCH_SHINGLES:
            yield frequent()
            held, size = [], 0
            seen.clear()
    yield frequent()


def sketch_words(shingles: np.ndarray, n_set: int, salt: int, n_joined: int | None = JOINED_WORDS, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """The joined words of a set's sketches, each mixed with its band and position; sets agree in a value if
    they agree in a word.

    `n_set` is the size of the whole set. A band spans the sizes that sets of one size can link to, so a set
    takes part in its own band and, for larger partners, in the next. Words without a shingle say little and are left
    out, unless `n_joined` is None: then all words are joined, and no link can be missed.
    """
    ratio = 100 / percent
    own = int(math.log(n_set) / math.log(ratio) + 1e-9)
    found = []
    for band in (own, own + 1):
        n_words = int(2 * ratio ** (band + 1) * (100 - percent) / (100 + percent)) + 1
        limit = n_joined or n_words
        draws = -(-limit // n_words)
        seeds = np.arange(draws, dtype=np.uint64) + np.uint64(salt * 1000 + 1)
        places = (mixed(shingles[None, :] ^ (seeds * np.uint64(0x9E3779B97F4A7C15))[:, None]) % np.uint64(n_words)).astype(np.int64)
        places += np.arange(draws)[:, None] * n_words
        places, values = places.ravel(), mixed(np.tile(shingles, draws))
        if n_joined is None:  # a value of 0 at every place
            places, values = np.append(places, np.arange(n_words)), np.append(values, np.zeros(n_words, np.uint64))
        joined = places < limit
        places, values = places[joined], values[joined]
        if len(places):
            order = np.argsort(places, kind="stable")
            places = places[order]
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            words = np.bitwise_xor.reduceat(values[order], first)
            at = places[first].astype(np.uint64) + np.uint64((salt * 1000 + band) << 40)
            found.append(mixed(words + at * np.uint64(0xD1342543DE82EF95)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _to_lowest(word: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word with its smallest node; and links of all its other nodes to that one, with how many words say so."""
    order = np.argsort(word, kind="stable")
    word, node = word[order], node[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    lowest = np.minimum.reduceat(node, first) if len(word) else node
    each = np.repeat(lowest, np.diff(np.append(first, len(word))))
    links, counts = np.unique(np.stack([node, each], axis=1)[each != node], axis=0, return_counts=True)
    return word[first], lowest, links[:, 0].copy(), links[:, 1].copy(), counts


def _sketched(common: np.ndarray, n_buckets: int, n_joined: int | None):
    """Sketch words of all sets, dealt into buckets, as packed arrays. Sets of one slice that share a word are linked here,
    so a word that any number of sets share is sent once a slice."""
    def packed_parts(key: np.ndarray, *columns: np.ndarray) -> dict[int, list[bytes]]:
        bucket = (key.view(np.uint64) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(key) else np.zeros(0, np.int64)
        ends = np.append(first[1:], len(key))
        columns = [c[order] for c in columns]
        return {int(bucket[order[a]]): [c[a:b].tobytes() for c in columns] for a, b in zip(first, ends)}

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _texts(batches):
            words, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for node, shingles in {set_hash(s): s for s in sets if len(s)}.items():
                at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
                rare = shingles[common[at] != shingles] if len(common) else shingles
                own = sketch_words(rare, len(shingles), 0, n_joined)
                if 2 * len(rare) < len(shingles):
                    own = np.concatenate([own, sketch_words(shingles, len(shingles), 1, n_joined)])
                words.append(own)
                nodes.append(np.full(len(own), node, np.int64))
            word, lowest, a, b, n = _to_lowest(np.concatenate(words), np.concatenate(nodes))
            held, linked = packed_parts(word, word, lowest), packed_parts(a, a, b, n)
            buckets = sorted(held.keys() | linked.keys())
            rows = [[*held.get(k, [b""] * 2), *linked.get(k, [b""] * 3)] for k in buckets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int64()), *[pa.array([r[i] for r in rows], pa.binary()) for i in range(5)]],
                ["bucket", "words", "nodes", "a", "b", "n"])
    return emit


def _candidates(bucket: pa.Table) -> pa.Table:
    """Links each set of a bucket to the smallest one that has the same sketch word, so a word that any number
    of sets share costs one link a set."""
    read = lambda name, kind: np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
    _, _, a, b, n = _to_lowest(read("words", np.uint64), read("nodes", np.int64))
    return pa.table({"a": np.append(a, read("a", np.int64)), "b": np.append(b, read("b", np.int64)), "n": np.append(n, read("n", np.int64))})


def linked_groups(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each set, the index of the first set that it is connected to by links, itself included.

    Intersections of all sets are one matrix product over the shingles that two or more hold; shingles held by
    the same sets count together.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    counts = np.diff(np.append(first, len(values)))
    holders = np.bitwise_xor.reduceat(mixed(owner.astype(np.uint64) + np.uint64(1)), first)
    _, kept, weight = np.unique(holders[counts > 1], return_index=True, return_counts=True)
    first, counts = first[counts > 1][kept], counts[counts > 1][kept]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, len(first), BLOCK_SETS):
        some, n = first[a:a + BLOCK_SETS], counts[a:a + BLOCK_SETS]
        column = np.repeat(np.arange(len(some)), n)
        row = owner[np.repeat(some - np.cumsum(n) + n, n) + np.arange(n.sum())]
        holds = np.zeros((len(sets), len(some)), np.float32)
        holds[row, column] = 1
        shared += (holds * weight[a:a + BLOCK_SETS].astype(np.float32)) @ holds.T
    linked = (100 + percent) * shared.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :])
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            group[i], reached = i, np.array([i])
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(axis=0) & (group < 0))
                group[reached] = i
    return group


def _verified(block: pa.Table) -> pa.Table:
    """True links among the sets of a block: from each set to the block's centre, or else to the first of its group."""
    texts, centre = block["text"].combine_chunks(), block["centre"][0].as_py()
    sets = {set_hash(s): s for s in shingle_sets(texts) if len(s)}
    nodes = np.array(sorted(sets, key=lambda n: (n != centre, n)), np.int64)
    group = linked_groups([sets[n] for n in nodes.tolist()])
    return pa.table({"a": pa.array(nodes), "b": pa.array(nodes[group])})


def _in_blocks(sets: DataFrame, *keys: str) -> DataFrame:
    """`sets` with `n_blocks`, how many blocks the sets of a key take, and `part`, the one that each set is in."""
    size = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)
    sizes = sets.groupBy(*keys).agg(F.ceil(F.greatest(size, F.lit(0.5))).cast("int").alias("n_blocks"))
    return sets.join(sizes, list(keys)).withColumn("part", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))


def _stars(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Blocks of sets with the set that they share most words with, which is in each of its blocks."""
    centres = edges.groupBy("a", "b").agg(F.sum("n").alias("n")).groupBy(F.col("a").alias("node")).agg(
        F.max_by("b", F.struct("n", "b")).alias("centre"))
    around = _in_blocks(sets.join(centres, "node"), "centre")
    inside = around.groupBy("centre").agg(F.max("n_blocks").alias("n_blocks")).withColumnRenamed("centre", "node").join(sets, "node")
    return around.select("centre", "part", "id", "text_hash").unionByName(
        inside.select(F.col("node").alias("centre"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("part"), "id", "text_hash"))


def _joined_so_far(links: DataFrame) -> DataFrame:
    """`node` and `group` after following each set's link to a centre, that one's to its own, and so on, eight links far."""
    step = links.where("a <> b").groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    for _ in range(3):
        further = step.select(F.col("node").alias("group"), F.col("group").alias("next"))
        step = step.join(further, "group", "left").select("node", F.coalesce("next", "group").alias("group")).checkpoint()
    return step


def _still_apart(sets: DataFrame, edges: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of blocks in which all sets of a root meet that candidate links connect beyond their group in `joined`.

    Groups of more than a block have blocks of their own, which are never paired with each other; smaller ones share
    blocks.
    """
    sets = sets.join(joined, "node", "left").withColumn("group", F.coalesce("group", "node")).checkpoint()
    ends = sets.select("node", "group")
    across = edges.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b").where("x <> y")
    open_groups = across.select(F.explode(F.array("x", "y")).alias("group")).distinct()
    owned = _in_blocks(sets.join(open_groups, "group"), "root", "group").withColumn(
        "owner", F.when(F.col("n_blocks") > 1, F.col("group").cast("string")).otherwise(""))
    placed = _in_blocks(owned.drop("n_blocks", "part"), "root", "owner").withColumn("block", F.struct("owner", "part")).checkpoint()
    blocks = placed.select("root", "block").distinct()
    pairs = blocks.withColumnRenamed("block", "p").join(blocks.withColumnRenamed("block", "q"), "root").where(
        "p <= q and (p.owner <> q.owner or p.owner = '')")
    meeting = pairs.select("root", "p", "q", F.explode(F.array_distinct(F.array("p", "q"))).alias("block"))
    return placed.join(meeting, ["root", "block"]).select(F.col("root").alias("centre"), F.struct("p", "q").alias("part"), "id", "text_hash")


def _links(texts: DataFrame, sets: DataFrame, placed: DataFrame) -> DataFrame:
    """True links among the texts of each block; `placed` has id and text_hash of some of `sets`, and the block's `centre`
    and `part`. Few texts are moved that are not among `sets`."""
    place = F.shiftrightunsigned("text_hash", 64 - FILTER_BITS)
    bit = sets.select(F.shiftright(place, 6).alias("at"), place.bitwiseAND(63).cast("int").alias("bit"))
    known = bit.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    some = texts.withColumn("at", F.shiftright(place, 6)).join(F.broadcast(known), "at").where(
        F.getbit("bits", place.bitwiseAND(63)) == 1).select("id", "text_hash", "text")
    wanted = some.alias("t").join(placed.alias("s"), (F.col("t.text_hash") == F.col("s.text_hash")) & F.col("t.id").eqNullSafe(F.col("s.id")))
    return wanted.select("centre", "part", "text").groupBy("centre", "part").applyInArrow(_verified, "a long, b long").checkpoint()


def _compared(docs: DataFrame, n_joined: int | None) -> DataFrame:
    """For each doc_id and text hash: `n` shingles, `component` (its smallest doc_id), `n_rows` that have both, and whether
    they are `chosen` to stand for their component."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(
        _summaries, "id long, text_hash long, bytes long, n_shingles long, node long, shingle long, sets long").checkpoint()
    summaries = found.where("shingle is null")
    common = (
        found.where("shingle is not null").groupBy("shingle").agg(F.sum("sets").alias("n"))
        .where(F.col("n") >= COMMON_SETS).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).select("shingle").toArrow()
    )
    common = np.sort(common["shingle"].to_numpy().astype(np.int64).view(np.uint64))

    # A set has a link in each bucket at most for each of its words there, so more buckets than needed cost links.
    n_buckets = 1 + summaries.count() * 2 * JOINED_WORDS // WORDS_PER_BUCKET
    buckets = texts.select("text").mapInArrow(
        _sketched(common, n_buckets, n_joined), "bucket long, words binary, nodes binary, a binary, b binary, n binary")
    edges = buckets.groupBy("bucket").applyInArrow(_candidates, "a long, b long, n long").checkpoint()
    first = summaries.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "text_hash", "bytes")).alias("of"))
    sets = _in_blocks(connected_components(edges.select("a", "b")).join(first, "node").select("node", "root", "of.*"), "root").checkpoint()

    small = sets.where("n_blocks = 1").select(F.col("root").alias("centre"), "part", "id", "text_hash")
    large = sets.where("n_blocks > 1").drop("n_blocks", "part")
    if large.isEmpty():
        links = _links(texts, sets, small)
    else:
        links = _links(texts, sets, small.unionByName(_stars(large, edges)))
        links = links.unionByName(_links(texts, large, _still_apart(large, edges, _joined_so_far(links))))
    groups = connected_components(links)

    placed = summaries.where("node is not null").join(groups, "node", "left").select(
        "id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash"))
    smallest = placed.groupBy("root").agg(best.alias("best"))
    return placed.join(smallest, "root").groupBy("id", "text_hash").agg(
        F.first("n_shingles").alias("n"), F.first("best.id").alias("component"), F.count(F.lit(1)).alias("n_rows"),
        F.first(F.col("id").eqNullSafe(F.col("best.id")) & (F.col("text_hash") == F.col("best.text_hash"))).alias("chosen"))


def _joined(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Whole rows of `docs` as `row`, with their doc_id as `own` and what is known of them."""
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").cast("long").alias("own"), F.xxhash64("text").alias("h"))
    return rows.join(known, F.col("own").eqNullSafe(F.col("id")) & (F.col("h") == F.col("text_hash")), "left")


def similar_components(docs: DataFrame, n_joined: int | None = JOINED_WORDS) -> DataFrame:
    """`docs` with `n_shingles` and `component_id`, the smallest doc_id that a chain of links reaches.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or more;
    a shorter text is one shingle. Null and blank texts have none and are linked with nothing. Documents without
    a doc_id take part, and form components with a null id if no other has one. Repeated rows stay. An empty
    table gives no rows; input columns named like an added one are replaced.

    `n_joined` words of a set's sketch are compared; None compares all, which cannot miss a link but makes candidates of
    most sets of one size. Equal sets are one node. Texts are verified in blocks of bounded size, so neither a large
    group of copies nor a long text has to fit one task as a whole group.
    """
    return unpacked(_joined(docs, _compared(docs, n_joined)), "row", docs.columns, n_shingles=F.coalesce("n", F.lit(0)).cast("long"),
                    component_id=F.when(F.col("n").isNull(), F.col("own")).otherwise(F.col("component")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component: the one with the smallest doc_id, or any if none has one. Of repeated rows one
    stays too. Null and blank texts are linked with nothing and all stay; an empty table gives no rows."""
    rows = _joined(docs, _compared(docs, JOINED_WORDS))
    single = rows.where("n is null or (chosen and n_rows = 1)")
    # Only rows that are repeated have to meet; Spark keeps one of them in each task before that.
    order = Window.partitionBy("id", "text_hash").orderBy(F.lit(1))
    repeated = rows.where("chosen and n_rows > 1").withColumn("number", F.row_number().over(order)).where("number = 1").drop("number")
    return unpacked(single.unionByName(repeated), "row", docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and near-copy component of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_components(docs).select("doc_id", "n_shingles", "component_id")
