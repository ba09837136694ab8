"""Log ingestion: stamp, archive, route and quarantine received logs.

Every message is stamped once with its receive time. Outputs, each in
(log_date, batch_id) partitions:

* ``archive``    -- every parsable log as a JSON line, in gzip files
  ``{"msg_id", "received_ms", "route", "log"}``, ``log`` being the stamped object;
* ``startup``, ``event`` -- the routed logs (msg_id, log_date, stamped);
* ``quarantine`` -- bodies that are not JSON objects (msg_id, received_ms, body);
* ``ledger``     -- the msg_ids handled, used to drop redelivered copies that
  arrive in a later batch.

The replay job rebuilds the routed outputs of a day range from the archive
and replaces exactly those days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.logs import EVENT, STARTUP, route_of, stamp_and_route
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import read_partitioned
from pulseboard.sources.versions import replace_days
from pulseboard.streaming.common import (
    BATCH_COL,
    job_paths,
    run_concurrently,
    run_until_done,
    start_batches,
    unseen_rows,
    write_batch,
)
from pulseboard.streaming.dau import _log_day_range

ROUTES = (STARTUP, EVENT)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("received_ms", T.LongType()),
     T.StructField("log_date", T.StringType()), T.StructField(BATCH_COL, T.LongType())]
)
ROUTED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("stamped", T.StringType()),
     T.StructField("log_date", T.StringType()), T.StructField(BATCH_COL, T.LongType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("received_ms", T.LongType()),
     T.StructField("body", T.StringType()), T.StructField("log_date", T.StringType()),
     T.StructField(BATCH_COL, T.LongType())]
)
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("received_ms", T.LongType()),
     T.StructField("route", T.StringType()), T.StructField("log", T.StringType()),
     T.StructField("log_date", T.StringType()), T.StructField(BATCH_COL, T.LongType())]
)


def output_paths(base: str) -> dict[str, str]:
    return {n: f"{base}/{n}" for n in ("archive", "startup", "event", "quarantine", "ledger")}


def once_by_time(logs: DataFrame) -> DataFrame:
    """One row per message, in order of time across partitions.

    Copies share their receive time, so they meet in the same shuffle that brings each
    day's rows into few partitions. Outputs by day can then be written without another.
    """
    return logs.repartitionByRange("received_ms", "msg_id").dropDuplicates(["received_ms", "msg_id"])


def ingest_batch(batch: DataFrame, base: str, epoch_id: int) -> None:
    """Stamp, archive, route and quarantine one batch of received logs."""
    paths = output_paths(base)
    # The batch has a session of its own. Its cached rows may lie in as few partitions as
    # their size needs, so that the outputs get few files.
    batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
    stamped = stamp_and_route(once_by_time(batch), keep_body=True).persist()
    new = unseen_rows(
        stamped, paths["ledger"], LEDGER_SCHEMA, "msg_id", "log_date", epoch_id,
        time_col="received_ms",
    ).persist()
    # Materialize once, so the concurrent writes below share it instead of
    # each recomputing the batch.
    new.count()
    # Looking up earlier messages may have dealt the rows out by their ids.
    spread = new is not stamped
    # The stamped log is already JSON text: splice it in as the "log" field
    # instead of parsing it again.
    head = F.to_json(F.struct("msg_id", "received_ms", "route"))
    archive_line = F.concat(
        F.left(head, F.length(head) - 1), F.lit(',"log":'), F.col("stamped"), F.lit("}")
    )
    outputs = [
        (
            new.where(F.col("stamped").isNotNull()).select(archive_line.alias("value"), "log_date"),
            paths["archive"],
            "text",
        ),
        (
            new.where(F.col("stamped").isNull()).select("msg_id", "received_ms", "body", "log_date"),
            paths["quarantine"],
            "parquet",
        ),
    ] + [
        (new.where(F.col("route") == r).select("msg_id", "stamped", "log_date"), paths[r], "parquet")
        for r in ROUTES
    ]
    run_concurrently(
        [
            (lambda df=df, path=path, fmt=fmt: write_batch(df, path, "log_date", epoch_id, fmt=fmt, spread=spread))
            for df, path, fmt in outputs
        ]
    )
    # The ledger is written last: a batch replayed after a failure rewrites
    # its own partitions of every output, whatever was written before.
    ledger = new.select("msg_id", "received_ms", "log_date")
    write_batch(ledger, paths["ledger"], "log_date", epoch_id, spread=spread)
    new.unpersist()
    stamped.unpersist()


def read_archive(spark: SparkSession, base: str) -> DataFrame | None:
    """The archived logs: msg_id, received_ms, route, log (stamped JSON), log_date."""
    path = output_paths(base)["archive"]
    try:
        df = spark.read.schema(ARCHIVE_SCHEMA).json(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def ingested_messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per handled message: msg_id, log_date, route, stamped."""
    archive = read_archive(spark, base)
    parts = []
    if archive is not None:
        parts.append(archive.select("msg_id", "log_date", "route", F.col("log").alias("stamped")))
    quarantine = read_partitioned(spark, output_paths(base)["quarantine"], QUARANTINE_SCHEMA, "log_date")
    if quarantine is not None:
        parts.append(
            quarantine.select(
                "msg_id", "log_date", F.lit(None).cast("string").alias("route"),
                F.lit(None).cast("string").alias("stamped"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "msg_id long, log_date string, route string, stamped string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream app logs through stamping, archiving and routing; return one row
    per message (msg_id, log_date, route, stamped)."""
    base, checkpoint_path = job_paths(spark, "ingest", table_path, checkpoint_path)
    stream = source if source is not None else read_stream(
        spark, data_dir, "app_logs", max_files_per_trigger
    )
    q = start_batches(stream, lambda b, e: ingest_batch(b, base, e), checkpoint_path, trigger)
    run_until_done([q])
    return ingested_messages(spark, base)


def replay_days(spark: SparkSession, base: str, first_day: str, last_day: str) -> None:
    """Rebuild the routed outputs of days [first_day, last_day] from the archive,
    replacing those days."""
    archive = read_archive(spark, base)
    if archive is None:
        raise ValueError(f"no log archive under {base}")
    logs = (
        once_by_time(archive.where(F.col("log_date").between(first_day, last_day)))
        .select(
            "msg_id",
            "log_date",
            F.col("log").alias("stamped"),
            route_of(
                F.try_variant_get(F.try_parse_json(F.col("log")), "$.logType", "string")
            ).alias("route"),
        )
        .checkpoint(eager=True)
    )
    days = [r[0] for r in logs.select("log_date").distinct().collect()]
    paths = output_paths(base)

    def replace(route: str) -> None:
        stored = read_partitioned(spark, paths[route], ROUTED_SCHEMA, "log_date", days)
        rows = logs.where(F.col("route") == route).select("msg_id", "stamped", "log_date")
        replace_days(rows, paths[route], "log_date", days, stored, spread=False)

    if days:
        run_concurrently([(lambda r=r: replace(r)) for r in ROUTES])


def log_archive_replay(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Rebuild the startup and event outputs of a day range from the log archive.

    ``base_path`` names the folder of an ingestion job's outputs. Without
    one, the archive is first built from the app log table by the ingestion
    job. Without a range, every day is replayed. Returns the routed rows of
    the replayed days: msg_id, log_date, route, stamped.
    """
    if base_path is None:
        base_path, checkpoint = job_paths(spark, "ingest", None, None)
        q = start_batches(
            read_stream(spark, data_dir, "app_logs"),
            lambda b, e: ingest_batch(b, base_path, e),
            checkpoint,
        )
        run_until_done([q])
    if first_day is None or last_day is None:
        lo, hi = _log_day_range(spark, data_dir)
        first_day, last_day = first_day or lo, last_day or hi
    replay_days(spark, base_path, first_day, last_day)
    paths = output_paths(base_path)
    parts = []
    for route in ROUTES:
        routed = read_partitioned(spark, paths[route], ROUTED_SCHEMA, "log_date")
        if routed is not None:
            parts.append(
                routed.where(F.col("log_date").between(first_day, last_day)).select(
                    "msg_id", "log_date", F.lit(route).alias("route"), "stamped"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
