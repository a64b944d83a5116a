"""Database-style COPY of JSON files into a keyed table: in path order, all-or-nothing per file."""

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.values import column, zero_if_null
from playmart.operators.joins import lookup_join
from playmart.operators.keys import prepare_batch
from playmart.operators.rows import union_batches
from playmart.plans.loads import resolve_field_mapping
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.sources.files import Root, list_tree
from playmart.sources.json_lines import JSON_FILES, stage_delivery
from playmart.warehouse.constraints import violations
from playmart.warehouse.specs import TableSpec
from playmart.warehouse.store import Warehouse

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RejectedFileError(ValueError):
    """Raised when a strict copy rejects a file. Files earlier in path order are still loaded."""


def copy_files(
    warehouse: Warehouse,
    target: TableSpec,
    root: Root,
    schema: StructType,
    mapping: Mapping[str, str],
    strict: bool = False,
    claims_in_turn: int = 500_000,
) -> DataFrame:
    """Copy the ``.json`` files under ``root``; return ``(file_path, outcome, line_no, n_added)``.

    Each file is mapped, cleaned and deduplicated, keeping the first record per key. A file is
    rejected for the first reason that applies: a ``bad_line``; an ``invalid_row``, which violates a
    table constraint; a ``key_conflict`` with an existing row, a previously loaded file, or an
    earlier row of the same file. ``line_no`` is the first line that fails for that reason. All other
    files are ``loaded``. Keys in a rejected file do not conflict with later files. With ``strict``,
    the first rejection raises ``RejectedFileError``.
    """
    column_mapping = resolve_field_mapping(schema, mapping)
    spark = warehouse.spark
    warehouse.create_tables([target])
    with ScratchDir(spark) as scratch:
        files = list_tree(root, JSON_FILES, scratch)
        batch = stage_delivery(files, schema, scratch)
        rows = scratch.save(
            prepare_batch(
                batch.records,
                column_mapping,
                ["file_path", *target.key],
                LINEAGE_COLUMNS,
            )
        )
        is_conflict = F.col("rule").isin("stored_key", "repeated_key")
        invalid_rows = violations(
            rows, target, warehouse.read(target), LINEAGE_COLUMNS, within=["file_path"]
        )
        failures = scratch.save(
            _label_failures(batch.bad_lines, F.lit("bad_line")).union(
                _label_failures(
                    invalid_rows,
                    F.when(is_conflict, "key_conflict").otherwise("invalid_row"),
                )
            )
        )
        key = F.to_json(
            F.struct(
                *(column(name).try_cast(target.columns[name]) for name in target.key)
            )
        )
        file_keys = rows.select(*LINEAGE_COLUMNS, key.alias("key"))
        valid_file_keys = lookup_join(
            file_keys, failures.select("file_path").distinct(), "file_path", "left_anti"
        )
        key_owners = _resolve_key_conflicts(
            valid_file_keys.drop("line_no"), scratch, claims_in_turn
        )
        conflicts = lookup_join(file_keys, key_owners, "key", "inner").filter(
            "owner < file_path"
        )
        failures = failures.union(_label_failures(conflicts, F.lit("key_conflict")))
        outcomes = ScratchDir(spark).save(
            _summarize_file_outcomes(files.paths(), failures, rows)
        )

        is_loaded = F.col("outcome") == "loaded"
        rejection = (
            outcomes.filter(~is_loaded).orderBy("file_path").first() if strict else None
        )
        loaded = outcomes.filter(
            is_loaded & (F.col("file_path") < rejection.file_path)
            if rejection
            else is_loaded
        )
        warehouse.append(
            target,
            lookup_join(rows, loaded.select("file_path"), "file_path", "left_semi"),
        )
    if rejection:
        raise RejectedFileError(
            f"Refused {rejection.file_path}: {rejection.outcome} in line {rejection.line_no}."
        )
    return outcomes


def _label_failures(lines: DataFrame, outcome: Column) -> DataFrame:
    return lines.select(*LINEAGE_COLUMNS, outcome.alias("outcome"))


def _summarize_file_outcomes(
    paths: DataFrame, failures: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one outcome per file. The three rejection reasons take precedence in alphabetical order."""
    primary_failures = failures.groupBy("file_path").agg(
        F.min(F.struct("outcome", "line_no")).alias("worst")
    )
    return (
        paths.join(primary_failures, "file_path", "left")
        .join(rows.groupBy("file_path").count(), "file_path", "left")
        .select(
            "file_path",
            F.coalesce("worst.outcome", F.lit("loaded")).alias("outcome"),
            "worst.line_no",
            zero_if_null(F.when(F.col("worst").isNull(), F.col("count"))).alias(
                "n_added"
            ),
        )
    )


def _resolve_key_conflicts(
    pending: DataFrame, scratch: ScratchDir, claims_in_turn: int
) -> DataFrame:
    """Return ``(key, owner)`` for the files accepted when key conflicts are resolved in path order.

    Each iteration accepts the files that come first for all of their keys and rejects any file that
    shares a key with an accepted one, leaving only chains of overlapping files. To avoid one iteration
    per link of a long chain, each later iteration also resolves the first ``claims_in_turn`` pending
    ``(file_path, key)`` rows sequentially in a single task.
    """
    owner_batches = []
    sequential_files = pending.select("file_path").limit(0)
    while True:
        first_per_key = pending.groupBy("key").agg(F.min("file_path").alias("first"))
        is_first_for_all = F.bool_and(F.col("file_path") == F.col("first")).alias(
            "leads"
        )
        first_files = (
            lookup_join(pending, first_per_key, "key")
            .groupBy("file_path")
            .agg(is_first_for_all)
            .filter("leads")
        )
        accepted = lookup_join(
            pending,
            first_files.select("file_path").union(sequential_files),
            "file_path",
            "left_semi",
        )
        owner_batches.append(
            scratch.save(accepted.select("key", F.col("file_path").alias("owner")))
        )
        resolved = (
            lookup_join(pending, owner_batches[-1], "key", "left_semi")
            .select("file_path")
            .distinct()
        )
        pending, metrics = scratch.save_and_measure(
            lookup_join(pending, resolved, "file_path", "left_anti"), n=F.count("*")
        )
        if not metrics["n"]:
            return union_batches(owner_batches)
        next_claims = (
            pending.select("file_path", "key")
            .orderBy("file_path")
            .limit(claims_in_turn)
        )
        sequential_files = scratch.save(
            next_claims.mapInArrow(_resolve_claims_sequentially, "file_path string")
        )


def _resolve_claims_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the files accepted in path order. The last file may be truncated, so it is left unresolved."""
    rows = [row for batch in batches for row in zip(*batch.to_pydict().values())]
    accepted_keys, accepted_files = set(), []
    for file_path, file_rows in groupby(rows, itemgetter(0)):
        keys = {key for _, key in file_rows}
        if file_path != rows[-1][0] and accepted_keys.isdisjoint(keys):
            accepted_keys |= keys
            accepted_files.append(file_path)
    yield pa.record_batch({"file_path": pa.array(accepted_files, pa.string())})
