"""Explicit schemas for the inputs and core tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_schema(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields."""
    return StructType([schema[name] for name in names])


_NAMED_ENTITY_SCHEMA = struct_schema(display_name=TEXT)

# Year and citation count are raw strings here, so that dirty values reach the cleaning step unchanged.
WORK_SCHEMA = struct_schema(
    id=TEXT,
    title=TEXT,
    publication_year=TEXT,
    cited_by_count=TEXT,
    primary_topic=struct_schema(
        display_name=TEXT, domain=_NAMED_ENTITY_SCHEMA, field=_NAMED_ENTITY_SCHEMA
    ),
    authorships=ArrayType(
        struct_schema(
            author=struct_schema(id=TEXT, display_name=TEXT),
            institutions=ArrayType(_NAMED_ENTITY_SCHEMA),
        )
    ),
    publication_date=DATE,
    concepts=ArrayType(struct_schema(id=TEXT)),
)

LANDED_WORKS_SCHEMA = concat_schemas(
    struct_schema(
        batch_name=TEXT,
        work_pos=INT,
        concept_name=TEXT,
        harvested_at=TIMESTAMP,
        landed_at=TIMESTAMP,
    ),
    WORK_SCHEMA,
)
LANDING_FILES_SCHEMA = struct_schema(file_name=TEXT, landed_at=TIMESTAMP, content=BYTES)
API_PAGES_SCHEMA = struct_schema(
    fetch_id=LONG,
    page_no=INT,
    concept_name=TEXT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)
CONCEPT_CATALOG_SCHEMA = struct_schema(id=TEXT, display_name=TEXT)
HARVEST_REQUESTS_SCHEMA = struct_schema(
    request_id=LONG, concept_name=TEXT, max_works=INT
)
SELECTIONS_SCHEMA = struct_schema(
    selection_id=LONG,
    domain=TEXT,
    topic=TEXT,
    year_from=INT,
    year_to=INT,
    institutions=ArrayType(TEXT),
)

FLAT_SCHEMA = struct_schema(
    work_id=TEXT,
    title=TEXT,
    publication_year=LONG,
    cited_by_count=LONG,
    topic=TEXT,
    domain=TEXT,
    field=TEXT,
    author_name=TEXT,
    author_id=TEXT,
    institution=TEXT,
    batch_name=TEXT,
    work_pos=INT,
    auth_pos=INT,
)
QUARANTINE_SCHEMA = struct_schema(
    file_name=TEXT, reason=TEXT, size_bytes=LONG, landed_at=TIMESTAMP
)

HIERARCHY_COLUMNS = ("domain", "field", "topic")

# Sort order of the flat table; determines the first row of each work.
ROW_ORDER = ("batch_name", "work_pos", "auth_pos")

# Sort order of landed records; determines the latest version of each work.
COPY_ORDER = ("harvested_at", "batch_name", "work_pos")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise `SchemaMismatchError` listing any declared columns that are missing from `df` or have the wrong type."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and select the declared columns in schema order."""
    validate_schema(df, schema)
    return df.select(*schema.names)
