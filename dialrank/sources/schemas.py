"""Schema definitions for all input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
RATIO = DecimalType(18, 12)


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base``."""
    return StructType([*base.fields, *schema(**columns).fields])


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` listing all missing columns and type mismatches, if there are any."""
    actual_types = {column.name: column.dataType for column in actual_schema}
    errors = []
    for column in expected_schema:
        if column.name not in actual_types:
            errors.append(f"column {column.name} is missing")
        elif actual_types[column.name] != column.dataType:
            actual = actual_types[column.name].simpleString()
            expected = column.dataType.simpleString()
            errors.append(f"column {column.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def _build_fact_schema(id_column: str, **extra_columns: DataType) -> StructType:
    common_columns = {
        "activity_ts": TIME,
        "semester_key": LONG,
        "language_id": LONG,
        "rep_id": LONG,
    }
    return schema(
        **{id_column: LONG}, **common_columns, **extra_columns, loaded_at=TIME
    )


FACTS = {
    "fact_calls": _build_fact_schema("call_id", call_counter=LONG),
    "fact_leads": _build_fact_schema(
        "lead_event_id", action_id=INT, status_id=LONG, lead_counter=LONG
    ),
    "fact_orders": _build_fact_schema(
        "order_id",
        order_type_id=LONG,
        order_counter=LONG,
        stat_revenue=AMOUNT,
        actual_revenue=AMOUNT,
    ),
    "fact_acquisitions": _build_fact_schema(
        "acquisition_id", first_order_type_id=LONG, student_counter=LONG
    ),
    "fact_upsales": _build_fact_schema("upsale_id", order_type_id=LONG, upsales=AMOUNT),
}

# The first column of each dimension is its primary key.
DIMENSIONS = {
    "dim_semester": schema(semester_key=LONG, category=TEXT),
    "dim_lead_status": schema(status_id=LONG, is_quality_lead=TEXT, lead_type=TEXT),
    "dim_order_type": schema(order_type_id=LONG, order_type=TEXT),
    "dim_language": schema(language_id=LONG, language_name=TEXT),
    "dim_rep": schema(rep_id=LONG, rep_name=TEXT, start_date=DATE),
}

WAREHOUSE = {**FACTS, **DIMENSIONS, "roster": schema(rep_id=LONG, snapshot_date=DATE)}

_DAILY_MEASURES = {
    "contacted": LONG,
    "acquisitions": LONG,
    "orders": LONG,
    "actual_revenue": AMOUNT,
    "stat_revenue": AMOUNT,
    "upsales": AMOUNT,
    "calls": LONG,
}
DAILY_MEASURES = tuple(_DAILY_MEASURES)

DAILY_TOTALS = schema(
    activity_date=DATE,
    rank_date=DATE,
    segment_key=LONG,
    language_id=LONG,
    rep_id=LONG,
    **_DAILY_MEASURES,
)

KPI = schema(
    activity_date=DATE,
    rank_date=DATE,
    segment=TEXT,
    language_name=TEXT,
    rep_id=LONG,
    rep_name=TEXT,
    **_DAILY_MEASURES,
    rank_contacted=INT,
    rank_calls=INT,
)

RANK_HISTORY = schema(
    rep_id=LONG,
    snapshot_date=DATE,
    segment_key=LONG,
    language_id=LONG,
    age_months=INT,
    age_weeks=INT,
    is_new_hire=INT,
    n_calls=LONG,
    n_contacted=LONG,
    n_reg=LONG,
    reg_per_contacted=RATIO,
    reg_per_call=RATIO,
    rank_contacted=INT,
    rank_calls=INT,
)

INPUTS = {**WAREHOUSE, "kpi_export": KPI}
