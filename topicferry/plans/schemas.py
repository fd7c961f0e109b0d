"""Plans that query and update the schema catalog."""

from pyspark.sql import DataFrame, SparkSession

from topicferry import defaults
from topicferry.batch import registration
from topicferry.operators import catalog
from topicferry.paths import create_scratch_dir
from topicferry.sources.tables import read_table, read_topic


def latest_schema_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's latest schema version, which a framed publisher loads at startup."""
    return catalog.get_latest_versions(read_table(spark, data_dir, "schema_versions"))


def check_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each schema version for use by the framed publisher and report failure reasons."""
    return catalog.check_versions(read_table(spark, data_dir, "schema_versions"))


def register_schemas(
    spark: SparkSession, data_dir: str, *, work_dir: str = ""
) -> DataFrame:
    """Apply all logged schema registration requests and return the updated catalog."""
    run_dir = work_dir or create_scratch_dir(spark, "catalog")
    return registration.register_schemas(
        read_table(spark, data_dir, "schema_requests"),
        f"{run_dir}/catalog",
        f"{run_dir}/refused",
        initial=read_table(spark, data_dir, "schema_versions"),
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 'export-framed' messages per schema ID to show which schemas must be retained."""
    return catalog.count_schema_usage(
        read_topic(spark, data_dir, "published_messages", "export-framed"),
        read_table(spark, data_dir, "schema_versions"),
        defaults.SUBJECT,
    )
