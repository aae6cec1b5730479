"""Reading the pipeline's input tables and writing its stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the customer-record stream, one Parquet file each.
TOPIC_MESSAGES = "topic_messages"
API_RESPONSES = "api_responses"
BATCH_OFFSETS = "batch_offsets"
DEMOGRAPHIC_STATE = "demographic_state"
GEOGRAPHY_STATE = "geography_state"
COUNTER_COMMITS = "counter_commits"
VIEW_VERSIONS = "view_versions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Snapshot read of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist yet) and return a fresh read of it.

    Writing and reading back cuts the lineage, so later steps start from the
    stored files rather than recomputing the whole plan, and a lost executor
    only costs the tasks of the current step.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_made_here(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run, so that nobody reads its rows any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


# Columns and purpose of the per-user state and counter tables.
STATE_AND_COUNTER_TABLES = {
    "gold_demographic_state": (
        "user_id STRING, gender STRING, age_group STRING, nationality STRING, injection_timestamp TIMESTAMP",
        "Demographic group of every customer, with the time of the version it comes from",
    ),
    "gold_demographics": ("gender STRING, age_group STRING, nationality STRING, customer_count BIGINT", "Current customers by gender, age group and nationality"),
    "gold_geography_state": (
        "user_id STRING, country STRING, state STRING, city STRING, injection_timestamp TIMESTAMP",
        "Place of every customer, with the time of the version it comes from",
    ),
    "gold_geography": ("country STRING, state STRING, city STRING, customer_count BIGINT", "Current customers by country, state and city"),
}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_text(path)}")


def create_table(spark: SparkSession, name: str, columns: str, path: str, comment: str) -> None:
    """Name the Parquet files at ``path``, which may not exist yet, unless the name is taken."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {_text(path)} COMMENT {_text(comment)}")


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None) -> None:
    """Name the Parquet table at ``path`` in the session catalog, with an optional comment."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    clause = f" COMMENT {_text(comment)}" if comment else ""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_text(path)}{clause}")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the table ``name`` show the Parquet files at ``path``; readers of the name see the old files or the new ones, whole."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_text(path)}")


def ensure_tables(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace and the empty state and counter tables below ``root`` if they are missing."""
    create_schema(spark, namespace, f"{root.rstrip('/')}/{namespace}.db")
    for name, (columns, comment) in STATE_AND_COUNTER_TABLES.items():
        create_table(spark, f"{namespace}.{name}", columns, f"{root.rstrip('/')}/{name}", comment)


def create_view(spark: SparkSession, name: str, query: str, comment: str) -> None:
    """Make the view ``name`` show the result of a query over stored files."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {_text(comment)} AS {query}")
