"""Near duplicates by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casekit.llm.hashing import encoded, in_pieces, mix, shingle_hashes, word_hashes
from casekit.operators.graph import connected_components
from casekit.session import materialize
from casekit.sources.tables import read_table

TREES, DEPTH = 16, 4
FIRST_TREES = 4
FEWEST_LINKS = 20
LEAST_DEPTH = 2
REACH = 2
NEAREST_ROWS = 4
OVERLAP = 256
PARITY_BITS = 1024
SAMPLED = 16
MOST_COMMON = 1_000_000
PAIRS_AT_ONCE = 1 << 17
MULTIPLIERS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last in in_pieces(texts):
        hashes, counts = shingle_hashes(*word_hashes(texts[first:last]), width)
        for part in np.split(hashes, np.cumsum(counts)[:-1]):
            yield np.unique(part)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row a set."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    hashes = np.concatenate(sets)
    values = [np.minimum.reduceat(hashes * m ^ (m >> np.uint64(7)), starts) for m in MULTIPLIERS]
    return (mix(np.stack(values, axis=1)) >> np.uint64(32)).astype(">u4")


def parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS`` places.

    Two sets differ in at least as many shingles as these bits differ.
    """
    places = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).tobytes()


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Shingles that occur often in a sample of the texts, the rarest first."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in encoded(batch["text"]):
                values, counts = np.unique(np.concatenate(list(shingle_sets(texts, width))), return_counts=True)
                yield pd.DataFrame({"shingle": values.view(np.int64), "n": counts})

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    often = sample.mapInPandas(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 2")
    found = often.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas()
    return found["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``n_shingles``, a 128-bit key of the shingle set, and the signature of every text.

    ``marks`` holds the lowest byte of each signature value, to estimate similarity with;
    ``parity`` bounds it.  ``firsts`` are the first shingles of the set in one
    order for all sets, common ones last.  Sets that are similar enough share
    one of these, as what remains is too little.
    """
    common = common_shingles(docs, width)
    by_value = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_value], by_value + 1))

    def firsts(shingles: np.ndarray) -> np.ndarray:
        values, ranks = shared.value
        if len(values):
            at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
            shingles = shingles[np.argsort(np.where(values[at] == shingles, ranks[at], 0), kind="stable")]
        return shingles[:len(shingles) + 1 - -(-percent * len(shingles) // 100)].view(np.int64)

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, texts in encoded(batch["text"]):
                sets = list(shingle_sets(texts, width))
                full = [s for s in sets if len(s)]
                rows = iter(signatures(full) if full else [])
                own = [next(rows) if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[place], "n_shingles": [len(s) for s in sets],
                    "set_key": [np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else None for s in sets],
                    "signature": [None if values is None else values.tobytes() for values in own],
                    "marks": [None if values is None else values.astype(np.uint8).tobytes() for values in own],
                    "parity": [parity(s) if len(s) else None for s in sets],
                    "firsts": [firsts(s) if len(s) else None for s in sets]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(sketched, f"doc_id {kind}, n_shingles long, set_key binary, signature binary, marks binary, "
                                      "parity binary, firsts array<long>")


def planted(nodes: DataFrame, trees: int) -> DataFrame:
    """A row of each node for each of the first ``trees`` trees, with its part of the signature."""
    paths = [F.struct(F.lit(t).alias("tree"), F.substring("signature", t * DEPTH * 4 + 1, DEPTH * 4).alias("path"))
             for t in range(trees)]
    return nodes.select("node", "size", "marks", "component", F.explode(F.array(*paths)).alias("t")).select(
        "t.*", "node", "size", "marks", "component")


def sorted_orders(forest: DataFrame, turn: int) -> DataFrame:
    """The rows of all trees, each tree sorted by signature, spread over tasks by range.

    Nodes of equal signature stand in an order that differs by tree and turn,
    so that over time they meet many others.
    """
    n = int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = forest.withColumn("tie", F.xxhash64("node", "tree", F.lit(turn)))
    return mixed.repartitionByRange(n, "tree", "path", "tie").sortWithinPartitions("tree", "path", "tie")


def neighbour_pairs(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of nodes of different components that are next to each other in a sorted order.

    Rows near the end of a component's run meet the next components on that
    side, as far as they share the first levels of the tree, their sizes allow
    the similarity and their signatures agree often enough; a pair that should
    pass fails about once in 10 million.
    """
    chance, n = percent / 100, TREES * DEPTH
    least = n * chance - 5.5 * (n * chance * (1 - chance)) ** 0.5
    marks = np.frombuffer(b"".join(rows["marks"]), dtype=np.uint8).reshape(len(rows), n)
    paths = np.frombuffer(b"".join(rows["path"]), dtype=">u4").reshape(len(rows), DEPTH)
    tree, node, size, component = (rows[c].to_numpy() for c in ("tree", "node", "size", "component"))
    run = np.cumsum(np.append(True, component[1:] != component[:-1])) - 1
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    ends = np.append(starts[1:], len(rows)) - 1
    found = []
    for ahead in range(1, REACH + 1):
        for edge, target in ((starts, run + ahead), (ends, run - ahead)):
            a = np.flatnonzero((target >= 0) & (target < len(starts)))
            b = edge[target[a]]
            near = (tree[a] == tree[b]) & (paths[a, :LEAST_DEPTH] == paths[b, :LEAST_DEPTH]).all(axis=1)
            near &= (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
            near &= (component[a] != component[b]) & (np.abs(a - b) <= NEAREST_ROWS)
            a, b = a[near], b[near]
            alike = (marks[a] == marks[b]).sum(axis=1) >= least
            found.append(np.stack([np.minimum(node[a], node[b])[alike], np.maximum(node[a], node[b])[alike]]))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1]})


def candidates(forest: DataFrame, percent: int, turn: int = 0) -> DataFrame:
    """Distinct candidate pairs from all sorted orders."""
    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            if len(rows):
                yield neighbour_pairs(rows, percent)
            before = rows.tail(OVERLAP)

    return sorted_orders(forest, turn).mapInPandas(paired, "a long, b long").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with whether their whole shingle sets are similar enough, compared one pair at a time."""
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b")
    common = joined.select("a", "b", (F.size("one") + F.size("two")).alias("sizes"),
                           F.size(F.array_intersect("one", "two")).alias("common"))
    return common.select("a", "b", (100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).alias("linked"))


def least_shared(one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles sets of these sizes must share to be similar enough."""
    return -(-percent * (one + two) // (100 + percent))


def prefix_rows(components: DataFrame) -> DataFrame:
    """A row for each of a node's first shingles that a node of another component has among its own.

    ``place`` is the shingle's place in the whole set, and ``before`` counts
    the node's rows before it.
    """
    of_shingle, of_node = Window.partitionBy("shingle"), Window.partitionBy("node").orderBy("place")
    rows = components.select("node", "component", F.posexplode("firsts").alias("place", "shingle"))
    met = rows.withColumn("least", F.min("component").over(of_shingle)).withColumn(
        "most", F.max("component").over(of_shingle)).where("least < most").drop("least", "most")
    return met.withColumn("before", F.row_number().over(of_node) - 1).join(
        components.select("node", "size", "parity"), "node")


def pairs_apart(rows: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """Each pair of different components once for every first shingle the two have in common.

    Left out are pairs that can't share enough others before and after it, and
    pairs whose parities differ in too many places.  What a set has before a
    first shingle of another can only be shared if both have a row for it.
    ``rows`` are sorted by shingle and component.
    """
    shingle, component, node = (rows[c].to_numpy() for c in ("shingle", "component", "node"))
    size, place, before = (rows[c].to_numpy(dtype=np.int64) for c in ("size", "place", "before"))
    odd = np.frombuffer(b"".join(rows["parity"]), dtype=np.uint64).reshape(len(rows), PARITY_BITS // 64)
    new = shingle[1:] != shingle[:-1]

    def ends(changes: np.ndarray) -> np.ndarray:
        edges = np.append(np.flatnonzero(changes) + 1, len(rows))
        return np.repeat(edges, np.diff(edges, prepend=0))

    firsts = ends(new | (component[1:] != component[:-1]))
    counts = ends(new) - firsts
    totals = np.cumsum(counts)
    start = 0
    while start < len(rows):
        done = totals[start] - counts[start]
        stop = max(start + 1, int(np.searchsorted(totals, done + PAIRS_AT_ONCE, "right")))
        a = np.repeat(np.arange(start, stop), counts[start:stop])
        b = firsts[a] + np.arange(len(a)) - (totals[a] - counts[a] - done)
        most = np.minimum(before[a], before[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
        least = least_shared(size[a], size[b], percent)
        a, b, least = (of_pair[most >= least] for of_pair in (a, b, least))
        alike = np.bitwise_count(odd[a] ^ odd[b]).sum(axis=1) <= size[a] + size[b] - 2 * least
        a, b = a[alike], b[alike]
        a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
        yield pd.DataFrame({"a": node[a], "b": node[b], "size_a": size[a], "size_b": size[b]})
        start = stop


def possible_pairs(components: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can be similar enough; none that is gets lost.

    Of two sets, consider the one whose first shingles end earlier in the
    common order.  What the sets share is either among the first shingles of
    both or among the rest of that one, which bounds the number shared.
    """
    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            shingles = batch["shingle"].to_numpy()
            if not len(shingles):
                continue
            if not held or held[-1]["shingle"].iloc[-1] != shingles[-1]:
                cut = int(np.searchsorted(shingles, shingles[-1]))
                yield from pairs_apart(pd.concat([*held, batch[:cut]], ignore_index=True), percent)
                held, batch = [], batch[cut:]
            held.append(batch)
        if held:
            yield from pairs_apart(pd.concat(held, ignore_index=True), percent)

    n = int(components.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prefix_rows(components).repartition(n, "shingle").sortWithinPartitions("shingle", "component")
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    rest = F.ceil(percent * F.greatest("size_a", "size_b") / 100) - 1
    return rows.mapInPandas(paired, "a long, b long, size_a long, size_b long").groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared")).where(F.col("shared") + rest >= least).select("a", "b")


def merge(labels: DataFrame, results: DataFrame) -> DataFrame | None:
    """``labels`` with the components joined that the linked pairs connect; None if there are none."""
    ends = labels.select("node", "component")
    links = materialize(results.where("linked").join(ends.toDF("a", "src"), "a").join(ends.toDF("b", "dst"), "b")
                        .select("src", "dst").distinct(), "near-merges")
    if links.isEmpty():
        return None
    merged = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    return materialize(labels.join(merged.toDF("component", "least"), "component", "left").select(
        "node", "row", F.coalesce("least", "component").alias("component")), "near-labels")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Texts are linked if 100 * shared >= ``percent`` * all shingles of the two;
    a component is all that links reach.  Texts of equal sets count as one
    node.  Each of several trees sorts the nodes by a signature of its own, so
    similar texts stand next to each other.  Candidates are neighbours with a
    common prefix: where many texts share a prefix, only those that share a
    longer one are neighbours.  Links are confirmed on whole sets.  The next
    round looks past the texts already in one component and orders equal
    signatures anew; this ends when a round over all trees links few of its
    pairs, at most one in ``FEWEST_LINKS``.  A component may thus be of any size
    without its pairs being listed.  Last, all pairs still apart that
    share one of their first shingles, in an order with common ones last, are
    compared, so that every link is found.  Where many texts are almost similar
    enough, these are many.

    ``id_col`` must hold whole numbers; rows of one id must have one text.
    Rows without id or words are linked with nothing.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the component) and
    ``kept``, true for that smallest id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Sketches are several times as large as all else, so they are written once and looked up by row.
    sketched = materialize(sketch(texts, width, percent).withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    nodes = materialize(sketched.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "row")).alias("first")).select(
        "set_key", F.col("first.doc_id").alias("node"), "first.row"), "near-nodes")

    def with_sketches(labels: DataFrame) -> DataFrame:
        return labels.join(sketched.select("row", F.col("n_shingles").alias("size"), "signature", "marks", "parity", "firsts"), "row")

    def as_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, texts in encoded(batch["text"]):
                sets = [s.view(np.int64) for s in shingle_sets(texts, width)]
                yield pd.DataFrame({"node": batch["doc_id"].iloc[place].to_numpy(), "shingles": sets})

    def compared(pairs: DataFrame) -> DataFrame:
        ends = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-ends")
        sets = texts.join(ends, texts["doc_id"] == ends["node"], "left_semi").dropDuplicates(["doc_id"]).mapInPandas(
            as_sets, "node long, shingles array<long>")
        return materialize(confirmed(pairs, materialize(sets, "near-sets"), percent), "near-links")

    # The first look, in some of the trees, joins most copies, so that the others propose few pairs.
    labels = nodes.select("node", "row", F.col("node").alias("component"))
    pairs = candidates(planted(with_sketches(labels), FIRST_TREES), percent)
    tried, turn = None, 0
    while True:
        results = compared(materialize(pairs, "near-candidates"))
        found = results.agg(F.count("*").alias("pairs"), F.count_if("linked").alias("links")).first()
        labels = merge(labels, results) or labels
        if turn and found["links"] * FEWEST_LINKS <= found["pairs"]:
            break
        tried = results.select("a", "b") if tried is None else tried.unionByName(results.select("a", "b"))
        turn += 1
        pairs = candidates(planted(with_sketches(labels), TREES), percent, turn).join(tried, ["a", "b"], "left_anti")
    pairs = materialize(possible_pairs(with_sketches(labels), percent), "near-possible")
    labels = merge(labels, compared(pairs)) or labels
    found = materialize(nodes.join(labels.select("node", "component"), "node").select("set_key", "component"), "near-components")
    own = nodes.select("set_key", F.col("node").alias("first"))
    return sketched.join(own, "set_key", "left").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate component, that of the smallest id."""
    dropped = near_duplicates(docs, width, percent, id_col, text_col).where("not kept").select(
        F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
