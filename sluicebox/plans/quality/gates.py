"""Quality gates that block rows or entire loads before publishing.

Each gate writes its rows once, partitioned by destination, and publishes a view per destination.
All destinations are therefore updated together, and bronze is routed in a single pass.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.gates import enforce_specs, evaluate_loads, route_by_load
from sluicebox.operators.rule_specs import read_specs
from sluicebox.operators.validation import with_reasons_as_text
from sluicebox.sources.datasets import read_table
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import (
    CORE_COLUMNS,
    LINEAGE_COLUMNS,
    QUARANTINE_COLUMNS,
    read_trips,
)

LOAD_VERDICTS = "gate_verdicts"
GATED_ROWS = "gate_rows"
EXPECTATION_ROWS = "expectation_rows"


def file_quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_invalid_share: Fraction = Fraction(1, 10),
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Accept or hold each file load based on its fraction of invalid rows.

    Rows are published in the views ``gate_released``, ``gate_quarantine`` and ``gate_held``.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "gate")
    trips_df = read_trips(spark, data_dir).select(*CORE_COLUMNS, *LINEAGE_COLUMNS)
    rules = get_trip_rules(limits)
    loads_df = evaluate_loads(trips_df, rules, LINEAGE_COLUMNS, max_invalid_share)
    gate_results_df = warehouse.replace(LOAD_VERDICTS, loads_df)
    routed_df = route_by_load(trips_df, rules, LINEAGE_COLUMNS, gate_results_df)
    warehouse.replace(GATED_ROWS, routed_df, partition_by=["destination"])
    warehouse.publish_view(
        "gate_released", GATED_ROWS, trips_df.columns, "destination = 'released'"
    )
    for destination in ("quarantine", "held"):
        warehouse.publish_view(
            f"gate_{destination}",
            GATED_ROWS,
            QUARANTINE_COLUMNS,
            f"destination = '{destination}'",
        )
    return gate_results_df


def expectation_actions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enforce configured rules by severity: warn and keep a row, drop it, or block its whole load.

    Rows are published in the views ``expectation_kept`` and ``expectation_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "expectations")
    specs = read_specs(read_table(spark, data_dir, "rule_specs"))
    columns = [*CORE_COLUMNS, *LINEAGE_COLUMNS, "outcome", "failed_specs"]
    evaluated_df = enforce_specs(
        read_trips(spark, data_dir), specs, LINEAGE_COLUMNS
    ).select(*columns)
    stored_df = warehouse.replace(
        EXPECTATION_ROWS, evaluated_df, partition_by=["outcome"]
    )
    warehouse.publish_view(
        "expectation_kept", EXPECTATION_ROWS, columns, "outcome = 'kept'"
    )
    warehouse.publish_view(
        "expectation_quarantine", EXPECTATION_ROWS, columns, "outcome != 'kept'"
    )
    return with_reasons_as_text(stored_df.select(*columns), "failed_specs")
