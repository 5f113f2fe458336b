"""Structured Streaming over arriving extract files.

Extract files arrive under ``<root>/<table>/YYYY/MM/DD`` as JSON lines. The
file source records which files it has processed in the query's checkpoint,
and every sink here commits its output tagged with the micro-batch id, skipping
a batch id it has already committed. A restart therefore neither loses nor
double-applies a batch.

- ``stream_upsert`` adds each micro-batch's newest rows to a landing table
  kept as change files. The table is the newest row per key over all of them,
  so arrival order, batch boundaries and replays do not change it, and a batch
  writes its own rows only.
- ``stream_daily_purchases`` keeps distinct (day, order) and (day, customer)
  pairs in state and emits updated counts per purchase day.
- ``stream_status_transitions`` stores each order's distinct versions; for the
  orders of a batch it compares the transitions with and without the new
  versions and adds the difference, so the final counts do not depend on
  arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.current import latest_per_key
from marketlake.schemas import STAMP, TableSpec
from marketlake.sinks import files
from marketlake.sinks.changes import ChangeTable
from marketlake.sources.json_extract import JSON_OPTIONS

TRANSITIONS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("from_status", T.StringType()),
    T.StructField("to_status", T.StringType()),
    T.StructField("transitions", T.LongType()),
])


def read_extract_stream(
    spark: SparkSession, root: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the extract files of one table, in the order they arrive."""
    reader = spark.readStream.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(f"{root.rstrip('/')}/{table}/*/*/*")


class VersionedSink:
    """A table written as one folder per committed micro-batch.

    ``<path>/b<batch_id>`` holds the table's full state after that batch;
    the current table is the newest folder with Spark's ``_SUCCESS`` marker.
    A batch id already committed is skipped, which makes replays harmless.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[str] = []

    def _batches(self) -> list[int]:
        out = []
        for name in files.list_folders(self.spark, self.path):
            if name.startswith("b") and name[1:].isdigit() and files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                out.append(int(name[1:]))
        return sorted(out)

    def current(self) -> DataFrame:
        done = self._batches()
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/b{done[-1]:012d}")

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._batches()

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write the state after ``batch_id``; versions this sink wrote before
        the previous one are then removed, so storage stays at two copies."""
        folder = f"{self.path}/b{batch_id:012d}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(folder)
        self._written.append(folder)
        while len(self._written) > 2:
            files.delete_own(self.spark, self._written.pop(0))


def _valid(df: DataFrame, keys, ts: str) -> DataFrame:
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def source_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of a parquet table's files as they arrive under ``path``.

    A file stream watches a folder or a glob; a table stored as a single file
    is watched through a glob that matches exactly that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if files.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    spec: TableSpec,
    landing_path: str,
    checkpoint: str,
) -> DataFrame:
    """Merge every arriving extract file into a landing table; newest change wins.

    Rows with a NULL stamp or key part are rejected. Runs until all files
    present are processed and returns the landing table.
    """
    keys = list(spec.keys)
    table = ChangeTable(spark, landing_path, spec.schema, lambda rows: latest_per_key(rows, keys, spec.ts))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.committed(batch_id):
            table.add(_valid(batch, keys, spec.ts), batch_id)
            table.compact()

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()


def stream_daily_purchases(
    spark: SparkSession,
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
) -> DataFrame:
    """Distinct orders and customers per purchase day, updated as rows arrive.

    Repeated versions and copies of an order count once; late rows still
    count (no watermark, so the distinct pairs stay in state).
    """
    schema = T.StructType([
        T.StructField("purchase_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("customers", T.LongType()),
    ])
    sink = VersionedSink(spark, result_path, schema)
    pairs = stream.select(
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.explode(F.array(
            F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id")),
            F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
        )).alias("p"),
    ).select("purchase_date", "p.kind", "p.id").where(F.col("id").isNotNull())
    counts = pairs.dropDuplicates(["purchase_date", "kind", "id"]).groupBy("purchase_date").agg(
        F.count(F.when(F.col("kind") == "order", 1)).alias("orders"),
        F.count(F.when(F.col("kind") == "customer", 1)).alias("customers"),
    )

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        updated = batch.select(*schema.fieldNames())
        kept = sink.current().join(updated.select("purchase_date"), "purchase_date", "left_anti")
        sink.commit(kept.unionByName(updated), batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_counts)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.current()


def _changed_transitions(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """By how much new versions of orders change the count of each transition.

    Only the orders that arrived are looked at. One sorted pass over their
    versions compares each with the one before it, now and among those known
    earlier; transitions found both times cancel out.
    """
    columns = arrived.columns
    touched = known.join(arrived.select("order_id").distinct(), "order_id", "left_semi").select(*columns)
    versions = (
        touched.withColumn("known", F.lit(True))
        .unionByName(arrived.withColumn("known", F.lit(False)))
        .groupBy(*columns)
        .agg(F.max("known").alias("known"))
    )
    # Ties on the stamp are ordered by the other columns, NULL lowest.
    in_time = Window.partitionBy("order_id").orderBy(STAMP, *[c for c in columns if c not in ("order_id", STAMP)])
    status = F.struct("order_status")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    compared = versions.select(
        F.to_date(STAMP).alias("day"),
        "known",
        status.alias("now"),
        F.lag(status).over(in_time).alias("previous"),
        F.last(F.when(F.col("known"), status), ignorenulls=True).over(earlier).alias("previous_known"),
    )

    def transition(previous: str, holds: Column, n: int) -> Column:
        # The first version has no previous one, which differs from a previous status of NULL.
        return F.when(
            holds & ~F.col(previous).eqNullSafe(F.col("now")),
            F.struct(
                "day",
                F.col(f"{previous}.order_status").alias("from_status"),
                F.col("now.order_status").alias("to_status"),
                F.lit(n).cast("long").alias("transitions"),
            ),
        )

    found = F.array(transition("previous", F.lit(True), 1), transition("previous_known", F.col("known"), -1))
    return compared.select(F.explode(found).alias("t")).where("t IS NOT NULL").select("t.*")


def _add_up(transitions: DataFrame) -> DataFrame:
    total = transitions.groupBy("day", "from_status", "to_status").agg(F.sum("transitions").alias("transitions"))
    return total.where("transitions != 0")


def stream_status_transitions(
    spark: SparkSession,
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
) -> DataFrame:
    """Order status changes per day and (from, to), kept exact as late rows arrive.

    ``<result_path>/versions`` holds each order's distinct versions and
    ``<result_path>/transitions`` the changes that each batch made to the counts.
    """
    root = result_path.rstrip("/")
    versions = ChangeTable(spark, f"{root}/versions", stream.schema, DataFrame.distinct)
    counts = ChangeTable(spark, f"{root}/transitions", TRANSITIONS_SCHEMA, _add_up)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        if counts.committed(batch_id):
            return
        if not versions.committed(batch_id):
            versions.add(_valid(batch, ["order_id"], STAMP), batch_id)
        counts.add(_changed_transitions(versions.rows(before=batch_id), versions.batch(batch_id)), batch_id)
        # Only now: until its changes are counted, a batch must be told from those before it.
        versions.compact()
        counts.compact()

    query = (
        stream.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return counts.current()
