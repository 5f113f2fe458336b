"""Fixity audit of web archives (WARC) by Merkle trees.

Each record is hashed with its offset. Records are gathered by ordered ranges
of offsets, the ranges by FANOUT into larger ones, up to one root for each
archive. Two replicas are compared from the roots down, and only branches
that differ are followed, so an intact archive costs one comparison and a
damaged record is found along a single path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import session

#: Bytes of an archive whose records share a leaf of the tree, and branches of each node.
RANGE = 1 << 20
FANOUT = 16

#: Bytes of page text that one archive holds, and archives that one task writes.
ARCHIVE_BYTES = 16 << 20
ARCHIVES_PER_TASK = 8


def warc_records(pages: DataFrame) -> DataFrame:
    """archive, position, record: ``pages`` (page_id, url, html) as WARC/1.0
    resource records, packed into archives of about ARCHIVE_BYTES each.

    ``position`` is the record's offset in its archive. A null url or html is
    written as empty; repeated rows give a record each.
    """
    body, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    archives = 1 + total // ARCHIVE_BYTES
    archive = F.format_string("pages-%06d.warc", F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)))
    rows = pages.select(archive.alias("archive"), "page_id", F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    # Whole records are sorted, so the number of tasks follows the bytes.
    rows = rows.repartition(-(-archives // ARCHIVES_PER_TASK), "archive")
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    position = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("archive", position.alias("position"), "record")


def _same_archive(name: str = "archive") -> Column:
    return F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))


def _digest(order: str) -> Column:
    """One hash of all hashes of a group, in order."""
    parts = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: p["hash"]), ""), 256).alias("hash")


def _tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes by level: the records (archive, node = position, hash), then ranges up to the roots."""
    tree = [records]
    for level in range(levels):
        below, span = tree[-1], FANOUT if level else RANGE
        up = below.withColumn("up", F.floor(F.col("node") / span).cast("long"))
        # A range holds at most RANGE bytes of records, a larger one FANOUT hashes.
        tree.append(session.materialize(up.groupBy("archive", "up").agg(_digest("node")).withColumnRenamed("up", "node"), "fixity"))
    return tree


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """archive, position, status, first_hash and second_hash of every record on
    which two replicas (archive, position, record) differ.

    ``status`` is damaged (both have a record there, with other bytes), missing
    (only ``first`` has one) or extra (only ``second`` has one). Null archives
    are compared like any name; a null position counts as -1, a null record
    as empty. Records repeated at one position are compared as a set; further
    columns are ignored; two empty replicas do not differ.
    """

    def hashed(records: DataFrame) -> DataFrame:
        position = F.coalesce(F.col("position").cast("long"), F.lit(-1))
        content = F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256)
        one = records.select("archive", position.alias("node"), F.sha2(F.concat_ws(" ", position.cast("string"), content), 256).alias("hash"))
        return session.materialize(one, "fixity")

    sides = [hashed(first), hashed(second)]
    last = max(s.agg(F.max("node")).first()[0] or 0 for s in sides)
    levels, span = 1, RANGE
    while last >= span:
        levels, span = levels + 1, span * FANOUT
    trees = [_tree(s, levels) for s in sides]

    differing = None
    for level in range(levels, -1, -1):
        a, b = (t[level] for t in trees)
        if differing is not None:
            above = F.floor(F.col("n.node") / (FANOUT if level else RANGE)).cast("long")
            inside = F.col("n.archive").eqNullSafe(F.col("d.archive")) & (above == F.col("d.node"))
            a, b = (n.alias("n").join(differing.alias("d"), inside, "left_semi") for n in (a, b))
        if not level:
            a, b = (n.groupBy("archive", "node").agg(_digest("node")) for n in (a, b))
        both = a.alias("a").join(b.alias("b"), _same_archive() & (F.col("a.node") == F.col("b.node")), "full")
        apart = both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
            F.coalesce("a.archive", "b.archive").alias("archive"),
            F.coalesce("a.node", "b.node").alias("node"),
            F.col("a.hash").alias("first_hash"),
            F.col("b.hash").alias("second_hash"),
        )
        differing = session.materialize(apart, "fixity") if level else apart
    status = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("damaged")
    return differing.select("archive", F.col("node").alias("position"), status.alias("status"), "first_hash", "second_hash")
