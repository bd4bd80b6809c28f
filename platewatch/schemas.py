"""Table definitions: columns, defaults and constraints.

Parquet does not enforce constraints. The load jobs maintain them and ``operators.audits`` counts the violations.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from platewatch.rules import DEFAULT_RULES

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
COORDINATE = DecimalType(9, 6)


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when an insert omits it; ``parent`` is a foreign key's target table."""

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    default: str | int | None = None
    parent: str | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; if it is a surrogate, ``natural_key`` is also unique.

    Spark reads a row group in batches of thousands of rows, so tables with very large rows set ``rows_per_group``.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    rows_per_group: int | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def identity(self) -> tuple[str, ...]:
        """The key columns used to match incoming rows to existing rows."""
        return self.natural_key or (self.key,)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @cached_property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @cached_property
    def defaults(self) -> dict[str, str | int]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    @cached_property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Fields of a feed record. All are optional strings.
FEED_FIELDS = (
    "inspection_id",
    "dba_name",
    "aka_name",
    "license_",
    "facility_type",
    "risk",
    "address",
    "city",
    "state",
    "zip",
    "inspection_date",
    "inspection_type",
    "results",
    "violations",
    "latitude",
    "longitude",
)
_FEED_STRING_FIELDS = tuple(Field(name, STRING) for name in FEED_FIELDS)

COUNT_COLUMNS = (
    "priority_violations_count",
    "serious_violations_count",
    "core_violations_count",
    "total_violations_count",
)

INSPECTION_FEED = Table(
    "inspection_feed",
    (
        Field("record_no", BIGINT, required=True),
        Field("batch_no", INT, required=True),
        Field("fetched_at", TIMESTAMP, required=True),
        *_FEED_STRING_FIELDS,
    ),
)

# Landing zone tables: the landed records and the manifests of completed downloads.
LANDED_RECORDS = Table("landed_records", INSPECTION_FEED.fields)
DOWNLOAD_MANIFESTS = Table(
    "download_manifests",
    (
        Field("batch_no", INT, required=True),
        Field("records", BIGINT, required=True),
        Field("files", ArrayType(STRING), required=True),
        Field("finished_at", TIMESTAMP, required=True),
    ),
)

FEED_PAGES = Table(
    "feed_pages",
    (
        Field("page_id", BIGINT, required=True),
        Field("run_id", BIGINT, required=True),
        Field("row_offset", BIGINT, required=True),
        Field("row_limit", INT, required=True),
        Field("fetched_at", TIMESTAMP, required=True),
        Field("http_status", INT),
        Field("body", STRING),
    ),
    rows_per_group=32,
)

# Pagination settings used by each download run.
FEED_RUNS = Table(
    "feed_runs",
    (
        Field("run_id", BIGINT, required=True),
        Field("record_limit", BIGINT),
        Field("page_size", INT, required=True),
        Field("connections", INT, required=True),
    ),
)

QUARANTINED_RECORDS = Table(
    "quarantined_records",
    (
        Field("fingerprint", STRING, required=True),
        Field("record_no", STRING, required=True),
        Field("reason", STRING, required=True),
        *_FEED_STRING_FIELDS,
    ),
)

VOIDED_INSPECTIONS = Table(
    "voided_inspections",
    (
        Field("inspection_id", BIGINT),
        Field("voided_at", TIMESTAMP),
        Field("reason", STRING),
    ),
)

RAW_INSPECTIONS = Table(
    "raw_inspections",
    (
        Field("inspection_id", BIGINT, required=True),
        Field("dba_name", STRING, width=255),
        Field("aka_name", STRING, width=255),
        Field("license_number", BIGINT),
        Field("facility_type", STRING, width=100),
        Field("risk_level", STRING, width=50),
        Field("address", STRING, width=255),
        Field("city", STRING, width=50),
        Field("state", STRING, width=10),
        Field("zip_code", STRING, width=10),
        Field("inspection_date", DATE),
        Field("inspection_type", STRING, width=100),
        Field("results", STRING, width=50),
        Field("latitude", COORDINATE),
        Field("longitude", COORDINATE),
    ),
)

RAW_VIOLATIONS = Table(
    "raw_violations",
    (
        Field("violation_id", BIGINT, required=True),
        Field("inspection_id", BIGINT),
        Field("violation_code", INT),
        Field("violation_description", STRING, width=255),
        Field("severity_tier", STRING, width=50),
        Field("inspector_comment", STRING),
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", BIGINT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True),
        Field("month", INT, required=True),
        Field("month_name", STRING, required=True, width=20),
        Field("day_of_week", INT, required=True),
        Field("day_name", STRING, required=True, width=20),
        Field("is_weekend", INT, required=True),
    ),
)

DIM_FACILITY_TYPE = Table(
    "dim_facility_type",
    (
        Field("facility_type_key", BIGINT, required=True),
        Field("raw_name", STRING, required=True, width=150),
        Field("standardized_category", STRING, required=True, width=100),
    ),
    natural_key=("raw_name",),
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    (
        Field("geography_key", BIGINT, required=True),
        Field("street_address", STRING, required=True, width=255),
        Field("city", STRING, width=50, default=DEFAULT_RULES.city),
        Field("state", STRING, width=10, default=DEFAULT_RULES.state),
        Field("zip_code", STRING, width=10),
        Field("latitude", COORDINATE),
        Field("longitude", COORDINATE),
    ),
    natural_key=("street_address", "zip_code"),
)

DIM_ESTABLISHMENT = Table(
    "dim_establishment",
    (
        Field("establishment_key", BIGINT, required=True),
        Field("license_number", BIGINT, required=True),
        Field("dba_name", STRING, required=True, width=255),
        Field("aka_name", STRING, width=255),
        Field("risk_level", STRING, width=50),
        Field("first_inspection_date", DATE),
        Field("last_inspection_date", DATE),
    ),
    natural_key=("license_number", "dba_name"),
)

FACT_INSPECTIONS = Table(
    "fact_inspections",
    (
        Field("inspection_id", BIGINT, required=True),
        Field("date_key", BIGINT, parent=DIM_DATE.name),
        Field("establishment_key", BIGINT, parent=DIM_ESTABLISHMENT.name),
        Field("geography_key", BIGINT, parent=DIM_GEOGRAPHY.name),
        Field("facility_type_key", BIGINT, parent=DIM_FACILITY_TYPE.name),
        Field("inspection_type", STRING, required=True, width=100),
        Field("results", STRING, required=True, width=50),
        Field("is_failure", INT, required=True),
        *(Field(name, INT, default=0) for name in COUNT_COLUMNS),
        Field("days_since_last_inspection", INT),
        Field("prior_failures_cumulative", INT, default=0),
    ),
)

FACT_VIOLATIONS = Table(
    "fact_violations",
    (
        Field("violation_id", BIGINT, required=True),
        Field("inspection_id", BIGINT, parent=FACT_INSPECTIONS.name),
        Field("violation_code", INT, required=True),
        Field("violation_description", STRING, required=True, width=255),
        Field("severity_tier", STRING, required=True, width=50),
        Field("severity_weight", INT, required=True),
        Field("inspector_comment", STRING),
    ),
)

STAGING_TABLES = (RAW_INSPECTIONS, RAW_VIOLATIONS)
KEYED_DIMENSIONS = (DIM_FACILITY_TYPE, DIM_GEOGRAPHY, DIM_ESTABLISHMENT)
DIMENSIONS = (DIM_DATE, *KEYED_DIMENSIONS)
FACT_TABLES = (FACT_INSPECTIONS, FACT_VIOLATIONS)
STAR_TABLES = (*DIMENSIONS, *FACT_TABLES)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)
# The large tables, whose rows are looked up by inspection id.
INSPECTION_TABLES = (*STAGING_TABLES, *FACT_TABLES)

# Surrogate key columns generated by the load jobs.
SURROGATE_KEYS = tuple(table.key for table in (*KEYED_DIMENSIONS, FACT_VIOLATIONS))
