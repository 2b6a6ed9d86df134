"""Conform source data to a target schema and add ingestion metadata (source file, run timestamp).

``renames`` maps source column names to target column names. Matching is case-insensitive.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sluicebox.functions.columns import quoted
from sluicebox.functions.text import has_text, parse_strictly
from sluicebox.functions.times import TimestampLike, instant, ntz_to_utc
from sluicebox.operators.rules import VALIDITY, Rule, RuleSet

SOURCE_FILE = "source_file"
BAD_COLUMNS = "bad_columns"
ORIGINAL_TEXT = "original_text"


class MissingColumnsError(ValueError):
    """Raised when the source data is missing columns required by the target schema."""


def conform_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, dropping all others except ``keep``."""
    source_fields = _resolve_source_fields(df.schema, schema, renames)
    casts = [
        _cast(source_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return df.select(*casts, *keep)


def conform_text(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse string columns into the types in ``schema`` without failing on malformed values.

    Malformed values become null and their columns are listed in ``bad_columns``. Blank strings
    become null without being flagged. ``original_text`` holds the raw row if any value is malformed.
    """
    source_fields = _resolve_source_fields(df.schema, schema, renames)
    source_cols = {name: quoted(source.name) for name, source in source_fields.items()}
    parsed_df = df.select(
        *(
            parse_strictly(source_cols[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
        F.struct("*").alias(ORIGINAL_TEXT),
    )
    parse_rules = RuleSet(
        Rule(
            name,
            VALIDITY,
            F.isnotnull(quoted(name)) | ~has_text(f"{ORIGINAL_TEXT}.{source_col}"),
        )
        for name, source_col in source_cols.items()
    )
    return parsed_df.select(
        *map(quoted, schema.names),
        parse_rules.reasons.alias(BAD_COLUMNS),
        F.when(parse_rules.any_fails, F.col(ORIGINAL_TEXT)).alias(ORIGINAL_TEXT),
    )


def plan_column_actions(
    source_schemas: Sequence[StructType],
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> list[tuple[str, int | None, str | None, str | None, str]]:
    """Return the conform action for each column: ``keep``, ``cast``, ``drop`` or ``missing``.

    Each entry is ``(name, 1-based position, source type, target type, action)``. If the source
    schemas differ, it reports the lowest position, all observed types and the most severe action.
    """
    target_types = {
        source: schema[target].dataType.simpleString()
        for target, source in _resolve_source_names(schema, renames).items()
    }
    occurrences = defaultdict(list)
    for source_schema in source_schemas:
        for position, field in enumerate(source_schema, 1):
            occurrences[field.name.lower()].append(
                (position, field.dataType.simpleString())
            )
    entries = []
    for name in occurrences | target_types:
        observed, target_type = occurrences[name], target_types.get(name)
        source_type = (
            " | ".join(sorted({data_type for _, data_type in observed})) or None
        )
        action = "keep" if source_type == target_type else "cast"
        action = "missing" if len(observed) < len(source_schemas) else action
        position = min(observed)[0] if observed else None
        entries.append(
            (
                name,
                position,
                source_type,
                target_type,
                action if target_type else "drop",
            )
        )
    return entries


def with_source_file(df: DataFrame, source: str | None = None) -> DataFrame:
    """Add ``source_file``, set to ``source`` if given or else each row's URI from the file scan."""
    source_file = F.col("_metadata.file_path") if source is None else F.lit(source)
    return df.withColumn(SOURCE_FILE, source_file)


def with_run_timestamp(
    df: DataFrame, output_col: str, timestamp: TimestampLike | None = None
) -> DataFrame:
    """Add ``timestamp`` as a constant column, defaulting to the query or micro-batch start time."""
    return df.withColumn(
        output_col,
        F.current_timestamp() if timestamp is None else F.lit(instant(timestamp)),
    )


def _resolve_source_names(
    schema: StructType, renames: Mapping[str, str] | None
) -> dict[str, str]:
    source_by_target = {target: source for source, target in (renames or {}).items()}
    return {name: source_by_target.get(name, name).lower() for name in schema.names}


def _resolve_source_fields(
    source_schema: StructType, schema: StructType, renames: Mapping[str, str] | None
) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in source_schema}
    source_names = _resolve_source_names(schema, renames)
    missing = [source for source in source_names.values() if source not in fields]
    if missing:
        raise MissingColumnsError(
            f"a delivery with columns {', '.join(source_schema.names)} lacks {', '.join(missing)}"
        )
    return {target: fields[source] for target, source in source_names.items()}


def _cast(field: StructField, target_type: DataType) -> Column:
    if isinstance(field.dataType, TimestampNTZType) and isinstance(
        target_type, TimestampType
    ):
        return ntz_to_utc(quoted(field.name))
    return F.col(quoted(field.name)).cast(target_type)
