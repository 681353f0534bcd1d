"""Declared schemas and readers for the health tables.

Reading with a declared schema skips type inference (an extra scan on CSV),
fails fast when a delivery changes type, and lets the Parquet reader prune
columns and push filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Survey of heart-disease risk factors: intake columns, then the survey's own 18.
SURVEY_RESPONSES_SCHEMA = _schema(
    [
        ("response_id", LongType()),
        ("state_code", StringType()),
        ("interview_ts", TimestampType()),
        ("received_ts", TimestampType()),
        ("HeartDisease", StringType()),
        ("BMI", DoubleType()),
        ("Smoking", StringType()),
        ("AlcoholDrinking", StringType()),
        ("Stroke", StringType()),
        ("PhysicalHealth", DoubleType()),
        ("MentalHealth", DoubleType()),
        ("DiffWalking", StringType()),
        ("Sex", StringType()),
        ("AgeCategory", StringType()),
        ("Race", StringType()),
        ("Diabetic", StringType()),
        ("PhysicalActivity", StringType()),
        ("GenHealth", StringType()),
        ("SleepTime", DoubleType()),
        ("Asthma", StringType()),
        ("KidneyDisease", StringType()),
        ("SkinCancer", StringType()),
    ]
)

# Cohort baseline exams with a ten-year outcome; several numbers arrive as text.
COHORT_EXAMS_SCHEMA = _schema(
    [
        ("participant_id", LongType()),
        ("male", IntegerType()),
        ("age", IntegerType()),
        ("education", StringType()),
        ("currentSmoker", IntegerType()),
        ("cigsPerDay", StringType()),
        ("BPMeds", StringType()),
        ("prevalentStroke", IntegerType()),
        ("prevalentHyp", IntegerType()),
        ("diabetes", IntegerType()),
        ("totChol", StringType()),
        ("sysBP", DoubleType()),
        ("diaBP", DoubleType()),
        ("BMI", StringType()),
        ("heartRate", StringType()),
        ("glucose", StringType()),
        ("TenYearCHD", IntegerType()),
    ]
)

# Lookup of survey areas.
SURVEY_STATES_SCHEMA = _schema(
    [
        ("state_code", StringType()),
        ("state_name", StringType()),
        ("region", StringType()),
        ("adult_population", LongType()),
    ]
)

SURVEY_LABEL = "HeartDisease"
SURVEY_KEY = "response_id"
# The survey's own columns, after the intake columns.
SURVEY_SOURCE_COLUMNS = [f.name for f in SURVEY_RESPONSES_SCHEMA.fields[4:]]
SURVEY_CATEGORICAL = [
    f.name for f in SURVEY_RESPONSES_SCHEMA.fields[4:] if isinstance(f.dataType, StringType) and f.name != SURVEY_LABEL
]
SURVEY_NUMERIC = [f.name for f in SURVEY_RESPONSES_SCHEMA.fields[4:] if isinstance(f.dataType, DoubleType)]
SURVEY_EXCLUDED = ["response_id", "state_code", "interview_ts", "received_ts"]

COHORT_LABEL = "TenYearCHD"
COHORT_KEY = "participant_id"
COHORT_SOURCE_COLUMNS = [f.name for f in COHORT_EXAMS_SCHEMA.fields[1:]]
COHORT_TEXT_COLUMNS = [f.name for f in COHORT_EXAMS_SCHEMA.fields if isinstance(f.dataType, StringType)]
# Columns the numeric workflow leaves out of its model.
COHORT_UNUSED_COLUMNS = [
    "education",
    "currentSmoker",
    "BPMeds",
    "prevalentStroke",
    "prevalentHyp",
    "diabetes",
    "diaBP",
    "BMI",
    "heartRate",
]
COHORT_FEATURES = ["male", "age", "cigsPerDay", "totChol", "sysBP", "glucose"]
COHORT_ALL_FEATURES = [c for c in COHORT_SOURCE_COLUMNS if c != COHORT_LABEL]


def table_path(folder: str, name: str) -> str:
    """Path of table `name` in a folder holding one `<name>.parquet` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema.

    A declared column that the file lacks or holds as another type raises an
    error that names it; further columns of the file are left out.
    """
    found = {field.name: field.dataType.simpleString() for field in spark.read.parquet(path).schema}
    faults = [
        f"{field.name} is {found.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        # Files may hold timestamps without a time zone; they are read in the session's.
        if found.get(field.name, "").removesuffix("_ntz") != field.dataType.simpleString()
    ]
    if faults:
        raise ValueError(f"{path}: {'; '.join(faults)}")
    return spark.read.schema(schema).parquet(path)


def read_as_found(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder with the columns and types that its file holds."""
    with_zone = {"timestamp_ntz": "timestamp"}
    table = spark.read.parquet(table_path(folder, name))
    zoned = {f.name: table[f.name].cast(with_zone[f.dataType.simpleString()]) for f in table.schema if f.dataType.simpleString() in with_zone}
    return table.withColumns(zoned) if zoned else table


def read_survey_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The survey responses of a table folder, read with their declared schema."""
    return read_table(spark, table_path(folder, "survey_responses"), SURVEY_RESPONSES_SCHEMA)


def read_cohort_exams(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort exams of a table folder, read with their declared schema."""
    return read_table(spark, table_path(folder, "cohort_exams"), COHORT_EXAMS_SCHEMA)


def read_survey_states(spark: SparkSession, folder: str) -> DataFrame:
    """The survey area lookup of a table folder, read with its declared schema."""
    return read_table(spark, table_path(folder, "survey_states"), SURVEY_STATES_SCHEMA)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    null_value: str | None = None,
) -> DataFrame:
    """Read a headed CSV file.

    Without a schema the types are inferred, which costs an extra scan; with
    one, the read is a single pass.  `null_value` names a text token that
    becomes null on read, such as 'NA'.
    """
    reader = spark.read.option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
