"""Post-load reconciliation to detect documents lost or duplicated between layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.functions.payloads import result_count
from rulescope.operators.rollup import GOLD_KEY
from rulescope.storage.scratch import create_local_dataframe
from rulescope.storage.tables import BRONZE, GOLD, LANDING, SILVER, TableError
from rulescope.storage.warehouse import Warehouse


def reconcile_layers(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each layer's row and document counts, and whether its document count matches raw.

    Raises ``TableError`` if a layer is missing or gold contains a duplicate key.
    """
    layers = {
        "raw": (LANDING, landing, result_count("raw_json")),
        "bronze": (BRONZE, warehouse.read(BRONZE), F.lit(1)),
        "silver": (SILVER, warehouse.read(SILVER), F.lit(1)),
        "gold": (GOLD, warehouse.read(GOLD), F.col("regulation_count")),
    }
    if duplicates := _find_duplicate_groups(warehouse.read(GOLD)).take(1):
        raise TableError(f"A key repeats in {GOLD.name}: {duplicates[0].asDict()}")

    totals = {
        layer: df.agg(
            F.expr(table.row_count),
            zero_if_null(F.sum(docs_per_row)).alias("documents"),
        ).first()
        for layer, (table, df, docs_per_row) in layers.items()
    }
    return create_local_dataframe(
        warehouse.spark,
        "layer string, row_count bigint, document_count bigint, matches_raw boolean",
        [
            (layer, *row, row.documents == totals["raw"].documents)
            for layer, row in totals.items()
        ],
    )


def _find_duplicate_groups(gold: DataFrame) -> DataFrame:
    """Return keys that have a duplicate part or are stored both unsplit (part 0) and in parts."""
    row_count = F.count("*")
    is_duplicate = (row_count > F.count_distinct("part")) | (row_count > 1) & (
        F.min("part") == 0
    )
    return (
        gold.groupBy(*GOLD_KEY)
        .agg(is_duplicate.alias("repeats"))
        .filter("repeats")
        .drop("repeats")
    )
