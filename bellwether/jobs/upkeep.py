"""Compact the patches accumulated by loads and flag updates to keep fact table reads fast."""

from pyspark.sql.functions import col, lit

from bellwether.plans.build import DASHBOARD_BASIS, base_tables
from bellwether.plans.refresh import find_changed_keys
from bellwether.schemas import FACT_KEY
from bellwether.sources.stored import FACT
from bellwether.sources.warehouse import Warehouse

MAX_PATCH_WRITES = 16


def compact_patches(warehouse: Warehouse) -> None:
    """Rewrite the fact table with its patches merged in. Changes not yet applied to the dashboard remain tracked."""
    transaction = warehouse.begin()
    snapshot = transaction.base
    dashboard_basis = transaction.base.progress.get(DASHBOARD_BASIS)
    transaction.replace(FACT, snapshot.read(FACT))
    if dashboard_basis and dashboard_basis["tables"] == base_tables(snapshot):
        pending_changes = transaction.staged.read(FACT).join(
            find_changed_keys(snapshot, dashboard_basis["version"]), list(FACT_KEY)
        )
        transaction.patch(
            FACT,
            pending_changes.withColumns(
                {"was_stored": lit(True), "passed_before": col("old_value")}
            ),
        )
        transaction.progress[DASHBOARD_BASIS] = dashboard_basis | {
            "tables": base_tables(transaction.staged)
        }
    transaction.commit()


def tidy_up(warehouse: Warehouse, max_writes: int = MAX_PATCH_WRITES) -> None:
    """Once there are `max_writes` patches, compact them into one, or into the base table if they exceed its size.

    This limits write amplification: the table is rewritten only after loads have written at least as much data.
    """
    snapshot = warehouse.snapshot()
    if len(snapshot.writes(FACT.patches)) < max_writes:
        return
    table_bytes, patch_bytes = (
        sum(
            snapshot.root.size(f"{table.name}/{write}")
            for write in snapshot.writes(table)
        )
        for table in (FACT, FACT.patches)
    )
    if patch_bytes > table_bytes:
        compact_patches(warehouse)
    else:
        warehouse.compact(FACT.patches)
