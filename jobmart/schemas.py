"""Explicit schemas for every table and document that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DATE, TIMESTAMP = DateType(), TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, all nullable and in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


# Maps each lake column to its data type and its source field path in an API posting.
POSTING_FIELDS = {
    "url": (STRING, "url"),
    "keyword": (STRING, "keyword"),
    "id": (STRING, "id"),
    "posting_date": (STRING, "posting-date"),
    "opening_date": (STRING, "opening-timestamp"),
    "expiration_date": (STRING, "expiration-date"),
    "read_cnt": (LONG, "read-cnt"),
    "apply_cnt": (LONG, "apply-cnt"),
    "company_name": (STRING, "company.detail.name"),
    "company_url": (STRING, "company.detail.href"),
    "title": (STRING, "position.title"),
    "industry_code": (STRING, "position.industry.code"),
    "industry_name": (STRING, "position.industry.name"),
    "location_code": (STRING, "position.location.code"),
    "location_name": (STRING, "position.location.name"),
    "job_type_code": (STRING, "position.job-type.code"),
    "job_type_name": (STRING, "position.job-type.name"),
    "job_mid_code": (STRING, "position.job-mid-code.code"),
    "job_mid_name": (STRING, "position.job-mid-code.name"),
    "job_code": (STRING, "position.job-code.code"),
    "job_name": (STRING, "position.job-code.name"),
    "experience_level_code": (STRING, "position.experience-level.code"),
    "experience_level_min": (INT, "position.experience-level.min"),
    "experience_level_max": (INT, "position.experience-level.max"),
    "experience_level_name": (STRING, "position.experience-level.name"),
    "required_education_level_code": (STRING, "position.required-education-level.code"),
    "required_education_level_name": (STRING, "position.required-education-level.name"),
    "salary_code": (STRING, "salary.code"),
    "salary_name": (STRING, "salary.name"),
    "close_type_code": (STRING, "close-type.code"),
    "close_type_name": (STRING, "close-type.name"),
}

DATE_COLUMNS = ("posting_date", "opening_date", "expiration_date")
LIST_COLUMNS = ("keyword", "job_name", "location_name")


def build_nested_string_schema(paths: list[str]) -> StructType:
    """Build a nested schema with a string field at each dotted path.

    The API returns numbers both quoted and unquoted, and only a string field parses both forms.
    """
    children: dict[str, list[str]] = {}
    for path in paths:
        head, _, subpath = path.partition(".")
        children.setdefault(head, []).append(subpath)
    return make_struct(
        **{
            name: build_nested_string_schema(subpaths) if any(subpaths) else STRING
            for name, subpaths in children.items()
        }
    )


def _is_mart_column(column: str) -> bool:
    """Return whether a column is in the mart, which feeds charts and omits codes, numeric bounds and the company URL."""
    return not column.endswith(("_code", "_min", "_max")) and column != "company_url"


POSTING_SCHEMA = build_nested_string_schema(
    [path for _, path in POSTING_FIELDS.values()]
)
SNAPSHOT_KEY_SCHEMA = make_struct(snapshot_date=DATE, snapshot_hour=INT)
DAY_KEY_SCHEMA = make_struct(snapshot_date=DATE)

LAKE_ROW_SCHEMA = make_struct(
    **{name: data_type for name, (data_type, _) in POSTING_FIELDS.items()}
)
MART_ROW_SCHEMA = make_struct(
    **{
        field.name: DATE if field.name in DATE_COLUMNS else field.dataType
        for field in LAKE_ROW_SCHEMA
        if _is_mart_column(field.name)
    }
)

LAKE_SCHEMA = concat_schemas(
    LAKE_ROW_SCHEMA, make_struct(source=STRING), SNAPSHOT_KEY_SCHEMA
)
MART_SCHEMA = concat_schemas(MART_ROW_SCHEMA, DAY_KEY_SCHEMA)

TABLE_SCHEMAS = {
    "api_pages": make_struct(
        run_id=LONG,
        snapshot_ts=TIMESTAMP,
        page=INT,
        status=INT,
        body=STRING,
        fetched_at=TIMESTAMP,
    ),
    "raw_snapshots": make_struct(
        path=STRING,
        run_stamp=STRING,
        uploaded_at=TIMESTAMP,
        jobs=make_struct(total=STRING, job=ArrayType(POSTING_SCHEMA)),
    ),
    "lake_postings": concat_schemas(
        LAKE_ROW_SCHEMA, make_struct(file_path=STRING), SNAPSHOT_KEY_SCHEMA
    ),
    "lake_files": make_struct(path=STRING, modified_at=TIMESTAMP),
    "posting_details": make_struct(id=STRING, fetched_at=TIMESTAMP, description=STRING),
    "user_profiles": make_struct(
        user_id=LONG,
        desired_job=STRING,
        skills=STRING,
        region=STRING,
        years_experience=INT,
        education_level=INT,
    ),
    "resumes": make_struct(
        resume_id=LONG, user_id=LONG, submitted_at=TIMESTAMP, resume_text=STRING
    ),
    "term_vectors": make_struct(term=STRING, embedding=ArrayType(FloatType())),
}
