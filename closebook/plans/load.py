"""Ingest delivered bundles into the raw tables.

Each bundle is loaded or rejected as a whole. Loads are insert-only and keep the first record per
key. The eleven tables and the load log are committed atomically, and logged bundles are never
reprocessed, so loads are idempotent and safe to rerun after an interruption.
"""

import logging
import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import timestamp_ntz_literal
from closebook.operators.joins import (
    broadcast_if_small,
    join_lookup,
    estimate_scan_bytes,
)
from closebook.operators.merge import dedupe_first_wins, union_all, unseen_keys
from closebook.plans.raw_tables import (
    append_new_keys,
    initialize_missing_tables,
    write_tables_in_parallel,
)
from closebook.sources.bundles import (
    ARRIVAL_ORDER,
    LOADED,
    OUTCOME_COLUMNS,
    file_key,
    is_empty_record,
    packing_small_files,
    read_bundle_files,
    validate_bundles,
    section_records,
)
from closebook.sources.schemas import BUNDLES, LEDGER, RAW_TABLES, Table
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.tables import Source
from closebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = "load_log"

# Outcome for a file whose content has not changed since its last load.
UNCHANGED = "unchanged"

# Target batch size and maximum number of commits when loading a backlog.
COMMIT_BYTES = 256 * 2**30
_MAX_COMMITS = 100

_LAST_RUN_PROPERTY = "load_log.last_run"


def load_deliveries(warehouse: Warehouse, bundles: DataFrame) -> None:
    """Load bundles that are not yet in the load log, and record each outcome.

    A large backlog is committed in batches in arrival order, so an interruption loses only the
    batch in progress.
    """
    num_batches = min(
        math.ceil(estimate_scan_bytes(bundles) / COMMIT_BYTES), _MAX_COMMITS
    )
    with scratch_scope(), packing_small_files(bundles):
        if LOAD_LOG in warehouse:
            bundles = find_pending_bundles(bundles, warehouse.read(LOAD_LOG))
            if bundles.isEmpty():
                return
        warehouse.marks[_LAST_RUN_PROPERTY] = (
            warehouse.marks.get(_LAST_RUN_PROPERTY, 0) + 1
        )
        for batch in _batch_by_arrival(bundles, num_batches):
            _load_and_commit(warehouse, batch)


@scratch_scope()
def reload_files(
    spark: SparkSession, files: str, target: str | None = None
) -> DataFrame:
    """Load a file or directory that is overwritten in place, and return the full load log.

    Unlike a load from a ``json:`` source, this does not rely on modification times. It reads and
    logs every file in filename order, and loads those whose content has changed.
    """
    warehouse = Warehouse(spark, target)
    run_id = warehouse.marks[_LAST_RUN_PROPERTY] = (
        warehouse.marks.get(_LAST_RUN_PROPERTY, 0) + 1
    )
    bundles = read_bundle_files(spark.read, files, numbered=True)
    bundle_id = (F.lit(run_id << 40) + F.col("position")).alias("bundle_id")
    received_at = timestamp_ntz_literal(datetime.now()).alias("received_at")
    with packing_small_files(bundles):
        _load_and_commit(
            warehouse, bundles.select(bundle_id, received_at, "file_path", "body")
        )
    return warehouse.read(LOAD_LOG)


def _batch_by_arrival(bundles: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        (cutoffs,) = bundles.agg(F.percentile_approx("received_at", quantiles)).first()
        for cutoff in sorted(set(cutoffs or ())):
            in_batch = F.col("received_at") <= timestamp_ntz_literal(cutoff)
            yield bundles.filter(in_batch)
            bundles = bundles.filter(~in_batch)
    yield bundles


@scratch_scope()
def _load_and_commit(warehouse: Warehouse, bundles: DataFrame) -> None:
    is_file_source = "file_path" in bundles.columns
    digest = F.sha2("body", 256) if is_file_source else F.expr("string(NULL)")
    # Parse bundle bodies once. Each table then reads only its own column of the result.
    validated = validate_bundles(bundles.withColumn("file_digest", digest))
    if is_file_source and LOAD_LOG in warehouse:
        validated = _mark_unchanged_bundles(validated, warehouse.read(LOAD_LOG))
    validated = materialize(validated)

    inserted = _insert_records(warehouse, validated.filter(F.col("outcome") == LOADED))
    run_id = F.lit(warehouse.marks[_LAST_RUN_PROPERTY])
    log_entries = warehouse.append(
        LOAD_LOG, _build_log_entries(validated, inserted).withColumn("load_run", run_id)
    )
    warehouse.commit()
    if rejected := refused_bundles(log_entries).count():
        logger.warning(
            "Refused %d bundles; see %s at %s", rejected, LOAD_LOG, warehouse.location
        )


def _mark_unchanged_bundles(validated: DataFrame, load_log: DataFrame) -> DataFrame:
    """Mark files whose digest matches their last load as unchanged, to avoid duplicate FX rates."""
    last_digest = F.max_by("file_digest", "load_run").alias("last_digest")
    last_digests = (
        load_log.dropna(subset=["file_path"]).groupBy(file_key()).agg(last_digest)
    )
    keyed = validated.select("*", file_key())
    is_unchanged = F.expr("file_digest <=> last_digest")
    joined = keyed.join(
        broadcast_if_small(materialize(last_digests)), "file_key", "left"
    )
    return joined.drop("file_key").withColumns(
        {
            "outcome": F.when(is_unchanged, UNCHANGED).otherwise(F.col("outcome")),
            "reason": F.when(~is_unchanged, F.col("reason")),
        }
    )


def find_pending_bundles(bundles: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return bundles that are not in the load log.

    The earliest pending arrival time is found without reading bundle bodies, which are then read
    only from that time onward. Few of those bundles are already logged, so the anti-join rarely
    needs a shuffle.
    """
    arrivals = bundles.select("bundle_id", "received_at")
    (start_time,) = (
        unseen_keys(arrivals, load_log, "bundle_id").agg(F.min("received_at")).first()
    )
    if start_time is None:
        return bundles.limit(0)
    is_recent = F.col("received_at") >= timestamp_ntz_literal(start_time)
    processed = materialize(
        arrivals.filter(is_recent).join(load_log, "bundle_id", "left_semi")
    )
    return bundles.filter(is_recent).join(
        broadcast_if_small(processed), "bundle_id", "left_anti"
    )


def get_first_records(accepted: DataFrame, table: Table) -> DataFrame:
    """Return a table's first record per key from the accepted bundles, or all if it has no key."""
    records = section_records(accepted, table)
    return (
        dedupe_first_wins(records, table.key, ARRIVAL_ORDER) if table.key else records
    )


def _insert_records(warehouse: Warehouse, accepted: DataFrame) -> DataFrame:
    """Insert into all raw tables, and return the ``bundle_id`` of each new row."""

    def insert(table: Table) -> DataFrame:
        return append_new_keys(
            warehouse, table, get_first_records(accepted, table)
        ).select("bundle_id")

    return union_all(write_tables_in_parallel(warehouse.spark, RAW_TABLES, insert))


def _build_log_entries(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    sections_sql = ", ".join(f"""struct('{table.name}' AS table_name,
                   array_size({table.name}) AS offered,
                   array_size(filter({table.name}, record -> {is_empty_record(table)}))
                       AS skipped_empty)""" for table in RAW_TABLES)
    outcomes = validated.selectExpr(
        *OUTCOME_COLUMNS, "file_digest", f"array({sections_sql}) AS sections"
    )
    insert_counts = inserted.groupBy("bundle_id").agg(
        F.count("*").alias("inserted_rows")
    )
    return outcomes.join(insert_counts, "bundle_id", "left").fillna(
        {"inserted_rows": 0}
    )


def refused_bundles(load_log: DataFrame) -> DataFrame:
    """Return the rejected bundles in a load log, with their rejection reasons."""
    return load_log.filter(~F.col("outcome").isin(LOADED, UNCHANGED)).select(
        *OUTCOME_COLUMNS
    )


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Count received, empty, duplicate and inserted records per table over all accepted bundles."""
    accepted = warehouse.read(LOAD_LOG).filter(F.col("outcome") == LOADED)
    input_counts = accepted.select(F.inline("sections"))
    insert_counts = union_all(
        warehouse.read(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(bundle_id) AS inserted"
        )
        for table in RAW_TABLES
    )
    count_cols = ("offered", "skipped_empty", "inserted")
    return (
        input_counts.unionByName(insert_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .selectExpr(
            "table_name",
            "offered",
            "skipped_empty",
            "offered - skipped_empty - inserted AS ignored_repeats",
            "inserted",
        )
    )


def load_onto_stored_tables(warehouse: Warehouse, source: Source) -> None:
    """Load a source's bundles incrementally, copying its stored tables on the first run."""
    initialize_missing_tables(warehouse, source)
    load_deliveries(warehouse, source.scan(BUNDLES))


def run_load_bundles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load bundles into initially empty raw tables, and return record counts per table."""
    warehouse = Warehouse(spark, target)
    load_deliveries(warehouse, Source(spark, source).scan(BUNDLES))
    return summarize_load(warehouse)


def run_load_new_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append bundle records with new keys to the stored raw tables, and return the ledger."""
    warehouse = Warehouse(spark, target)
    load_onto_stored_tables(warehouse, Source(spark, source))
    return warehouse.read(LEDGER.name)


def run_resume_bundle_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pause_at: datetime | None = None,
) -> DataFrame:
    """Load a backlog in two runs, and return each bundle's outcome.

    The first run loads bundles received up to and including ``pause_at``, which defaults to the
    approximate median arrival time. The second resumes from persisted state only, like any restart.
    """
    bundles = Source(spark, source).scan(BUNDLES)
    if pause_at is None:
        pause_at = bundles.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    initial = Warehouse(spark, target)
    load_deliveries(
        initial, bundles.filter(F.col("received_at") <= timestamp_ntz_literal(pause_at))
    )

    restarted = Warehouse(spark, initial.location)
    load_deliveries(restarted, bundles)
    return restarted.read(LOAD_LOG).select("bundle_id", "outcome", "inserted_rows")
