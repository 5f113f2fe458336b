"""Mixing overlapping sources to target weights.

Documents are summed up by the set of sources they belong to (their pattern).
A min-cost flow then routes words from patterns to the sources' targets: each
further copy of a document costs more than the one before, so nothing is
repeated while unused text could serve. Last, documents are picked in a
seeded order until each flow is met; long ones are only picked where they
fit, so that a flow ends among short ones.
"""

from __future__ import annotations

from collections import Counter, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm.text import joined_in_place

#: Parts of a pattern's seeded order whose sizes are summed before documents are placed.
STRETCHES = 4096

#: A document is long if it has more than one such part of its pattern's words.
LONG = 100


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times its size; what
    is cut off is shared again among the others by weight."""
    caps, targets = [float(most * s) for s in sizes], [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), min(total, sum(caps))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if unit * weights[i] >= caps[i]}
        if not over:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in over:
            targets[i] = caps[i]
            left -= caps[i]
        open_ -= over
        left = max(left, 0.0)
    return targets


def min_cost_flow(supplies: list[int], members: list[list[int]], quotas: list[int], copies: int) -> list[dict[int, int]]:
    """Words that each pattern gives to each of its sources.

    Pattern p can give ``supplies[p]`` words per copy; the c-th copy costs c
    for each word. Sends as much as the quotas take, at the least cost: at once
    where a pattern has its only source to itself, else by shortest augmenting
    paths.
    """
    patterns = Counter(s for sources in members for s in sources)
    alone = [len(sources) == 1 and patterns[sources[0]] == 1 for sources in members]
    if any(alone):
        shared = iter(min_cost_flow(*[[x for x, a in zip(xs, alone, strict=True) if not a] for xs in (supplies, members)], quotas, copies))
        direct = lambda supply, s: {s: sent} if (sent := min(quotas[s], supply * copies)) else {}
        return [direct(supply, sources[0]) if a else next(shared) for supply, sources, a in zip(supplies, members, alone, strict=True)]
    if not supplies:
        return []
    start, end, first = 0, 1, 2 + len(supplies)
    to, room, cost, out = [], [], [], [[] for _ in range(first + len(quotas))]

    def arc(a: int, b: int, most: int, price: int) -> None:
        for x, y, r, c in ((a, b, most, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y), room.append(r), cost.append(c)

    for p, (supply, sources) in enumerate(zip(supplies, members, strict=True)):
        for c in range(1, copies + 1):
            arc(start, 2 + p, supply, c)
        for s in sources:
            arc(2 + p, first + s, supply * copies, 0)
    for s, quota in enumerate(quotas):
        arc(first + s, end, quota, 0)
    while True:
        away, came, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] and away[a] + cost[e] < away.get(to[e], 1 << 60):
                    away[to[e]], came[to[e]] = away[a] + cost[e], e
                    queue.append(to[e])
        if end not in came:
            break
        path, at = [], end
        while at != start:
            path.append(came[at])
            at = to[came[at] ^ 1]
        sent = min(room[e] for e in path)
        for e in path:
            room[e] -= sent
            room[e ^ 1] += sent
    return [{to[e] - first: room[e ^ 1] for e in out[2 + p] if to[e] >= first and room[e ^ 1]} for p in range(len(supplies))]


def mix(
    docs: DataFrame, targets: dict[str | None, float], copies: int = 2, seed: int = 0, max_patterns: int = 1_000_000
) -> DataFrame:
    """``docs`` (doc_id, sources, size) with ``used_for``: the source that each
    copy of the document serves; no entry if the document is left out.

    ``targets`` gives the words wanted from each source; sources it does not
    name get none. Each source receives its target to within a short document's
    size, as far as its documents and ``copies`` allow. The order in which
    documents are picked depends on doc_id and ``seed`` alone, so reruns agree;
    exact copies of a row may be treated differently from each other, but the
    rows returned are the same. A null ``sources`` counts as none, a null
    size as 0. Raises if there are more than ``max_patterns`` different sets
    of sources, as the flow is solved on one machine.
    """
    spark = docs.sparkSession
    known = F.coalesce("sources", F.array().cast("array<string>"))
    rows = docs.select("doc_id", known.alias("sources"), F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"))
    rows = rows.withColumns({"pattern": F.to_json(F.array_sort(F.array_distinct("sources"))), "place": F.xxhash64(F.lit(seed), "doc_id")})
    totals = rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.first("sources").alias("sources"))
    totals = session.materialize(totals, "mixing")
    found = totals.orderBy("pattern").take(max_patterns + 1)
    if len(found) > max_patterns:
        raise ValueError(f"documents fall into more than {max_patterns} sets of sources")

    names = list(targets)
    number = {name: i for i, name in enumerate(names)}
    members = [sorted({number[s] for s in r["sources"] if s in number}) for r in found]
    flows = min_cost_flow([r["words"] for r in found], members, [round(targets[n]) for n in names], copies)

    # Each pattern's copies lie on a line, one after the other; its sources take consecutive segments of it.
    segments = []
    for row, flow in zip(found, flows, strict=True):
        at = 0
        for s, sent in flow.items():
            segments.append((row["pattern"], names[s], at, at + sent))
            at += sent
    lines = spark.createDataFrame(segments, "pattern string, source string, low long, high long")
    lines = lines.groupBy("pattern").agg(F.collect_list(F.struct("source", "low", "high")).alias("segments"), F.max("high").alias("used"))
    lines = session.materialize(totals.select("pattern", "words").join(lines, "pattern"), "mixing")

    # The last copy is used in part. Long documents that fit into this part come first, the others last.
    long = rows.join(joined_in_place(lines), "pattern").where(F.col("size") * LONG > F.col("words"))
    fits = lambda s, d: F.when(
        s["left"] >= d["size"], F.struct((s["left"] - d["size"]).alias("left"), F.array_append(s["first"], d["place"]).alias("first"))
    ).otherwise(s)
    nothing = F.struct((F.col("used") % F.col("words")).alias("left"), F.array().cast("array<long>").alias("first"))
    # Fewer than LONG documents of a pattern are long.
    first = long.groupBy("pattern", "used", "words").agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("long")).select(
        "pattern", F.aggregate("long", nothing, fits)["first"].alias("first")
    )
    lines = session.materialize(lines.join(first, "pattern", "left"), "mixing")
    turn = F.when(F.col("size") * LONG <= F.col("words"), 1).when(F.array_contains("first", F.col("place")), 0).otherwise(2)
    stretch = turn * STRETCHES + F.pmod(F.shiftright("place", 32), F.lit(STRETCHES)).cast("int")
    rows = rows.join(joined_in_place(lines), "pattern", "left").withColumn("stretch", F.coalesce(stretch, F.lit(0)))

    stretches = rows.groupBy("pattern", "stretch").agg(F.sum("size").alias("stretch_words"))
    earlier = Window.partitionBy("pattern").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select("pattern", "stretch", F.coalesce(F.sum("stretch_words").over(earlier), F.lit(0)).alias("offset"))
    before = (
        Window.partitionBy("pattern", "stretch").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("inner", F.coalesce(F.sum("size").over(before), F.lit(0))).join(offsets, ["pattern", "stretch"])

    def served(copy: Column) -> Column:
        """The segments that hold the middle of this copy: one at most."""
        middle = copy * F.col("words") + F.col("offset") + F.col("inner") + F.col("size") / 2
        return F.transform(F.filter("segments", lambda s: (s["low"] <= middle) & (middle < s["high"])), lambda s: s["source"])

    used = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), served))
    none = F.array().cast("array<string>")
    return placed.select(
        "doc_id", "sources", "size", F.coalesce(used, none).alias("used_for")
    )
