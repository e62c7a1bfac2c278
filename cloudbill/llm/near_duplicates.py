"""Near-duplicate documents by chosen-path set-similarity join.

Every document becomes its set of five-word shingles.  Equal sets are merged
into one class first, so copies cost nothing afterwards.  Each class then
walks down several independent random trees: a node picks one of the class's
minwise tokens (now and then two, so that similar sets stay together on
average once at every depth) and the token's value names the child.  Small
nodes are compared exhaustively on their signatures.  A large node that mostly
consists of near copies of one member can't be split by going deeper, so all its
members count as candidates at once, as do those of nodes still large at the
last depth.
Candidate components, a superset of the true ones, are then settled on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.llm.components import connected_components
from cloudbill.llm.shingles import shingle_set
from cloudbill.sql import query

#: Link two documents when 100 * intersection >= PERCENT * union.
PERCENT = 85
TREES = 12
DEPTH = 8
#: Depth at which nodes are counted first.  One token is often part of a passage that many documents share, three seldom are.
FIRST_DEPTH = 3
TOKENS = 128
#: Largest node that is compared exhaustively, in classes.
NODE_LIMIT = 400
#: Largest candidate component settled in one task, in shingles and classes.
COMPONENT_SHINGLES = 4_000_000
COMPONENT_CLASSES = 5_000
#: Largest bitmap of doc_ids that is sent to every task: 16 MB.
BITMAP_BITS = 2**27
#: Estimated similarity from which a pair is a candidate: four standard errors of a signature below the threshold.
SLACK = 4.0

_rng = np.random.default_rng(20240502)
_FACTORS = _rng.integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32)


def signature(shingles: np.ndarray, rows: int = 1024) -> np.ndarray:
    """The minwise token of each of ``TOKENS`` hash functions, as its lower 16 bits.

    Other texts share these by chance in one of 65,536 cases, which only adds candidates.
    """
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(high), rows):
        np.minimum(least, ((high[start : start + rows, None] ^ _OFFSETS) * _FACTORS).min(axis=0), out=least)
    return least.astype(np.uint16)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, tokens = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            # two independent sums over the set name it, whatever order its words came in
            prints.append((int(shingles.sum()), int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum())))
            tokens.append(signature(shingles).tobytes() if len(shingles) else None)
        first, second = np.array(prints, np.uint64).reshape(-1, 2).T.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), pa.array(tokens, pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "tokens"],
        )


def _link_batch(pairs: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(list(pairs), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _least_agreement(percent: float) -> int:
    """Equal tokens from which two signatures make a candidate pair."""
    return int(np.floor(TOKENS * (percent / 100 - SLACK * np.sqrt(percent / 100 * (1 - percent / 100) / TOKENS))))


def _links_in_nodes(percent: float):
    bar = _least_agreement(percent)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for node in w.runs(batches, "node"):
            ids = node.column("doc_id").to_numpy()
            tokens = np.frombuffer(b"".join(node.column("tokens").to_pylist()), np.uint16).reshape(len(ids), TOKENS)
            found.extend((ids[hub], ids[other]) for hub, other in _spanning_stars(tokens, bar))
            if len(found) > 50_000:
                yield _link_batch(found)
                found = []
        yield _link_batch(found)

    return links


def _spanning_stars(tokens: np.ndarray, bar: int) -> Iterator[tuple[int, int]]:
    """Links that connect all rows joined by chains of pairs agreeing in ``bar`` tokens or more."""
    n = len(tokens)
    if n == 2:
        if np.count_nonzero(tokens[0] == tokens[1]) >= bar:
            yield 0, 1
        return
    near = np.zeros((n, n), bool)
    for i in range(n - 1):
        near[i, i + 1 :] = np.count_nonzero(tokens[i + 1 :] == tokens[i], axis=1) >= bar
    near |= near.T
    fresh = near.any(axis=1)
    for root in np.argsort(-near.sum(axis=1), kind="stable"):
        todo = [root] if fresh[root] else []
        fresh[root] = False
        while todo:
            hub = todo.pop()
            found = np.flatnonzero(near[hub] & fresh)
            fresh[found] = False
            todo.extend(found)
            yield from ((hub, other) for other in found)


def _like_hub(percent: float):
    bar = _least_agreement(percent)

    def like(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, hub = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16).reshape(-1, TOKENS) for name in ("tokens", "hub_tokens"))
            near = np.count_nonzero(one == hub, axis=1) >= bar
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(near.astype(np.int64))], ["node", "near"])

    return like


def _uniform_nodes(large: DataFrame, tokens: DataFrame, work: w.WorkTables, percent: float, label: str) -> DataFrame:
    """The nodes of which at least half the members look like near copies of the one with the smallest doc_id."""
    hubs = large.select("node", F.col("least").alias("doc_id")).distinct().join(tokens, "doc_id").select("node", F.col("tokens").alias("hub_tokens"))
    # stored first, so that Spark knows whether the hubs are small enough to send to every task
    hubs = work.keep(f"{label}-hubs", hubs)
    compared = large.join(hubs, "node").join(tokens, "doc_id").select("node", "tokens", "hub_tokens")
    near = compared.mapInArrow(_like_hub(percent), "node bigint, near bigint").groupBy("node").agg(F.avg("near").alias("share"))
    return work.keep(label, near.where("share >= 0.5").select("node"))


def _children(parent: str) -> str:
    """SQL text for the array of nodes that a class with ``tokens`` reaches from the node ``parent``."""
    return f"""transform(
        CASE WHEN pmod(xxhash64({parent}, 'two'), 1000) < {{doubled}}
             THEN array_distinct(array(pmod(xxhash64({parent}, 'a'), {TOKENS}), pmod(xxhash64({parent}, 'b'), {TOKENS})))
             ELSE array(pmod(xxhash64({parent}, 'a'), {TOKENS})) END,
        place -> xxhash64({parent}, place, substring(tokens, 2 * place + 1, 2)))"""


def _candidate_links(classes: DataFrame, work: w.WorkTables, percent: float, trees: int, depth: int, node_limit: int) -> DataFrame:
    """Links whose components hold every pair that the trees bring together and that looks similar enough."""
    children = _children("node").format(doubled=round(1000 * (100 / percent - 1)))
    nodes = query(f"SELECT doc_id, tokens, explode(transform(sequence(1, {trees}), t -> xxhash64(t))) AS node FROM {{c}}", c=classes)
    first = min(FIRST_DEPTH, depth)
    for _ in range(first):
        nodes = query(f"SELECT doc_id, tokens, explode({children}) AS node FROM {{n}}", n=nodes)
    nodes = _sized(nodes.select("doc_id", "node"), work, "nodes")
    small, large = nodes.where(F.col("n") <= node_limit).select("node", "doc_id"), nodes.where(F.col("n") > node_limit)
    whole = None
    if not large.isEmpty():
        whole = large
        if first < depth:
            # all that follows is about these classes alone, often a small part, so the signatures of all are joined only once
            tokens = work.keep("large-tokens", classes.select("doc_id", "tokens").join(large.select("doc_id").distinct(), "doc_id", "left_semi"))
            uniform = _uniform_nodes(large, tokens, work, percent, "uniform")
            whole, mixed = large.join(uniform, "node"), large.join(uniform, "node", "left_anti")
            # all further levels at once: a node counts if the one above it is too large to be compared
            level = mixed.select("doc_id", "node").join(tokens, "doc_id").selectExpr(
                "doc_id", "tokens", f"array(struct({first} AS level, 0L AS parent, node)) AS found", "array(node) AS last")
            for at in range(first + 1, depth + 1):
                level = query(
                    f"""SELECT doc_id, tokens, concat(found, flatten(transform(steps, s -> transform(s.next, x -> struct({at} AS level, s.node AS parent, x AS node))))) AS found,
                               flatten(steps.next) AS last
                        FROM (SELECT doc_id, tokens, found, transform(last, node -> struct(node, {children} AS next)) AS steps FROM {{l}})""", l=level)
            deeper = _sized(level.select("doc_id", F.inline("found")).where(f"level > {first}"), work, "deeper-nodes")
            large = deeper.where(F.col("n") > node_limit)
            uniform = _uniform_nodes(large.where(f"level < {depth}"), tokens, work, percent, "deeper-uniform")
            whole = whole.select("least", "doc_id").unionByName(large.join(uniform, "node").unionByName(large.where(f"level = {depth}")).select("least", "doc_id"))
            above = large.select("node").distinct().join(uniform, "node", "left_anti").unionByName(mixed.select("node").distinct())
            below = deeper.where(F.col("n") <= node_limit).join(above.withColumnRenamed("node", "parent"), "parent", "left_semi")
            small = small.unionByName(below.select("node", "doc_id"))
    compared = small.join(classes.select("doc_id", "tokens"), "doc_id")
    links = compared.repartition("node").sortWithinPartitions("node").mapInArrow(_links_in_nodes(percent), "a bigint, b bigint")
    return links if whole is None else links.unionByName(whole.select(F.col("least").alias("a"), F.col("doc_id").alias("b")))


def _sized(nodes: DataFrame, work: w.WorkTables, label: str) -> DataFrame:
    """Members of nodes that have more than one, with the size ``n`` and the ``least`` doc_id of the node."""
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    return work.keep(label, nodes.join(sizes, "node"))


def possible_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and few others, found without moving any text.

    Every task gets a bitmap of hashed ids, some 100 bits for each up to
    ``BITMAP_BITS`` in all.  The more ids there are beyond that, the more other
    rows pass; a join must follow.
    """
    bits = min(BITMAP_BITS, 100 * ids.count() + 1)
    place = f"pmod(xxhash64(doc_id), {bits}) + 1"
    bitmaps = query(
        f"""SELECT bitmap_bucket_number({place}) AS bucket, bitmap_construct_agg(bitmap_bit_position({place})) AS bitmap
            FROM {{i}} GROUP BY bitmap_bucket_number({place})""", i=ids)
    byte = f"conv(hex(substring(bitmap, CAST(bitmap_bit_position({place}) DIV 8 AS INT) + 1, 1)), 16, 10)"
    marked = F.expr(f"bitmap_bucket_number({place}) = bucket AND getbit(CAST({byte} AS BIGINT), CAST(bitmap_bit_position({place}) % 8 AS INT)) = 1")
    return docs.join(F.broadcast(bitmaps), marked, "left_semi")


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), sets], [*kept, "shingles"])


def _similar(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def exact_links(sets: list[np.ndarray], percent: int, first: int | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly the sets joined by chains of similar pairs.

    Sets are compared with all others at once through a table of which set
    holds which shingle.  Pairs already connected need no test of their own,
    so it is enough that every set outside the component that is largest in
    the end has had its turn.
    ``first``: only the first so many sets take turns; links among the others
    are not looked for.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    member, component, links = np.zeros(codes.max() + 1, np.int8), np.arange(len(sets)), []
    first = len(sets) if first is None else first
    waiting = np.arange(first)
    while True:
        outside = component != np.bincount(component).argmax()
        # a set that takes no turn is only found by the turns of all others
        due = waiting if outside[first:].any() else waiting[outside[waiting]]
        if not len(due):
            return links
        turn = due[0]
        waiting = waiting[waiting != turn]
        own = codes[starts[turn] : starts[turn + 1]]
        member[own] = 1
        shared = np.add.reduceat(member[codes], starts[:-1], dtype=np.int64)
        member[own] = 0
        for other in np.flatnonzero(_similar(shared, sizes[turn], sizes, percent)):
            if component[other] != component[turn]:
                component[component == component[other]] = component[turn]
                links.append((int(turn), int(other)))


def _to_least(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Links that connect the same nodes, each directly with the smallest one."""
    groups: dict[int, list[int]] = {}
    for a, b in links:
        one, other = sorted((groups.setdefault(a, [a]), groups.setdefault(b, [b])), key=len)
        if one is not other:
            other.extend(one)
            groups.update(dict.fromkeys(one, other))
    for node, group in groups.items():
        if node == group[0]:
            least = min(group)
            yield from ((least, member) for member in group if member != least)


def _settle(percent: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in w.runs(batches, "component"):
            ids = group.column("doc_id").to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            yield _link_batch(_to_least((ids[i], ids[j]) for i, j in exact_links(sets, percent)))

    return settle


def _settle_blocks(percent: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in w.runs(batches, "task"):
            asks = np.array(group.column("asks").to_pylist())
            order = np.argsort(~asks, kind="stable")
            ids = group.column("doc_id").to_numpy()[order].tolist()
            sets = [np.frombuffer(group.column("shingles")[int(i)].as_py(), np.uint64) for i in order]
            yield _link_batch((ids[i], ids[j]) for i, j in exact_links(sets, percent, int(asks.sum())))

    return settle


def _large_component_links(members: DataFrame, degrees: DataFrame, work: w.WorkTables, percent: int, classes: int, shingles: int, rounds: int = 3) -> DataFrame:
    """Exact links inside components too large for one task.

    A few hubs, those with most candidate links, are compared with all other
    members; near copies of one original end here, in one pass over the
    group.  Members outside the largest part that the hubs connect are then
    compared with all members, block by block.
    """
    unreached, found = members.join(degrees, "doc_id", "left").na.fill(0, ["degree"]), None
    for turn in range(rounds):
        hubs = unreached.groupBy("component").agg(F.max(F.struct("degree", F.col("doc_id").alias("hub"))).alias("top")).select("component", F.col("top.hub").alias("doc_id"))
        # stored first, so that Spark knows whether the hubs' sets are small enough to send to every task
        hubs = work.keep(f"hub-sets-{turn}", hubs.join(members, ["component", "doc_id"]).select("component", F.col("doc_id").alias("a"), F.col("shingles").alias("hub_shingles")))
        near = members.join(hubs, "component").where("doc_id <> a").mapInArrow(_near_hub(percent), "a bigint, b bigint")
        links = work.keep(f"hubs-{turn}", near)
        found = links if found is None else found.unionByName(links)
        reached = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().unionByName(hubs.select(F.col("a").alias("doc_id"))).distinct()
        unreached = work.keep(f"unreached-{turn}", unreached.join(reached, "doc_id", "left_anti"))
        if unreached.isEmpty():
            if turn == 0:
                # every member hangs on the only hub of its component
                return found
            break
    parts = connected_components(found, work, "hub-parts").withColumnRenamed("component", "part")
    placed = members.select("component", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    largest = placed.where("part IS NOT NULL").groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(F.max(F.struct("n", "part")).alias("top"))
    asks = work.keep("asks", query(
        "SELECT p.doc_id, NOT coalesce(p.part = l.top.part, false) AS asks FROM {p} p LEFT JOIN {l} l ON p.component = l.component", p=placed, l=largest))
    tasks = block_tasks(members.join(asks, "doc_id"), classes, shingles)
    return found.unionByName(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_settle_blocks(percent), "a bigint, b bigint"))


def block_tasks(members: DataFrame, classes: int, shingles: int) -> DataFrame:
    """Deal members out so that each one that ``asks`` meets all members of its component in some ``task``.

    A task joins two blocks of about ``classes`` members each, or fewer where
    both together would hold more than about ``shingles`` shingles.
    """
    blocks = query(
        f"""SELECT component, CAST(1 + greatest(count(*) / {classes}, 2 * sum(octet_length(shingles) / 8) / {shingles}) AS INT) AS blocks
            FROM {{m}} GROUP BY component""", m=members)
    placed = query("SELECT m.*, blocks, pmod(xxhash64(doc_id), blocks) AS block FROM {m} m JOIN {b} b ON m.component = b.component", m=members, b=blocks)
    asking = query("SELECT component, doc_id, shingles, true AS asks, block AS own, explode(sequence(0, blocks - 1)) AS other FROM {p} WHERE asks", p=placed)
    asked = query("SELECT DISTINCT component, block AS own FROM {p} WHERE asks", p=placed)
    # two members that both ask meet once: in their own block, or where the one of the lower block asks
    answering = query(
        """SELECT p.component, doc_id, shingles, false AS asks, own, block AS other
           FROM {p} p JOIN {a} a ON p.component = a.component WHERE NOT asks OR own < block""", p=placed, a=asked)
    return asking.unionByName(answering).select(F.xxhash64("component", "own", "other").alias("task"), "doc_id", "shingles", "asks")


def _near_hub(percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for hub, one in zip(batch.column("hub_shingles"), batch.column("shingles")):
                x, y = np.frombuffer(hub.as_py(), np.uint64), np.frombuffer(one.as_py(), np.uint64)
                kept.append(bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            batch = batch.filter(pa.array(kept, pa.bool_()))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("doc_id")], ["a", "b"])

    return near


def near_duplicates(
    docs: DataFrame,
    percent: int = PERCENT,
    trees: int = TREES,
    depth: int = DEPTH,
    node_limit: int = NODE_LIMIT,
    component_shingles: int = COMPONENT_SHINGLES,
    component_classes: int = COMPONENT_CLASSES,
) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``kept`` (true for that smallest document).  Texts that are null or
    blank have no shingles and are linked with nothing.  Rows without a
    doc_id are linked with nothing either; they are kept and have no
    component.  Repeated rows get equal results.
    """
    work = w.WorkTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = work.keep("signatures", docs.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, tokens binary"))
    linkable = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = work.keep("classes", linkable.groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")))
    links = work.keep("candidates", _candidate_links(classes, work, percent, trees, depth, node_limit).distinct())
    groups = connected_components(links, work, "candidate-components").withColumnRenamed("node", "doc_id")
    sized = groups.join(classes.select("doc_id", "n_shingles"), "doc_id").groupBy("component").agg(
        ((F.sum("n_shingles") > component_shingles) | (F.count("*") > component_classes)).alias("large"))
    members = possible_members(docs, groups).join(groups.join(sized, "component"), "doc_id").dropDuplicates(["doc_id"])
    members = work.keep("members", members.select("component", "doc_id", "large", "text").mapInArrow(_with_sets, "component bigint, doc_id bigint, large boolean, shingles binary"))
    small = members.where("NOT large").select("component", "doc_id", "shingles")
    confirmed = small.repartition("component").sortWithinPartitions("component").mapInArrow(_settle(percent), "a bigint, b bigint")
    large = members.where("large").select("component", "doc_id", "shingles")
    if not large.isEmpty():
        degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
        confirmed = confirmed.unionByName(_large_component_links(large, degrees, work, percent, component_classes, component_shingles))
    components = connected_components(confirmed, work, "components")
    return query(
        """SELECT s.doc_id, s.n_shingles, coalesce(c.component, n.class, s.doc_id) AS component_id,
                  coalesce(s.doc_id = coalesce(c.component, n.class, s.doc_id), true) AS kept
           FROM {s} s
           LEFT JOIN {n} n ON s.print_a = n.print_a AND s.print_b = n.print_b AND s.n_shingles = n.n_shingles AND s.doc_id IS NOT NULL
           LEFT JOIN {c} c ON n.class = c.node""",
        s=sets.select("doc_id", "n_shingles", "print_a", "print_b"), n=classes.select("print_a", "print_b", "n_shingles", F.col("doc_id").alias("class")), c=components)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the near-duplicate groups of all documents and the one document of each to keep."""
    return near_duplicates(w.documents(spark, sf_dir))
