"""Apply schema registration requests to the stored catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.operators.registration import assign_new_versions, find_invalid_requests
from topicferry.sinks.tables import VersionedTable, empty_table
from topicferry.sources.tables import CATALOG_SCHEMA

_STORED_SCHEMA = f"{CATALOG_SCHEMA}, added boolean"


def register_schemas(
    requests_df: DataFrame,
    catalog_dir: str,
    rejected_dir: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge registration requests into the catalog in ``catalog_dir`` and return that catalog.

    A new catalog is seeded with the ``initial`` versions; ``added`` is false only for those rows.
    An existing catalog is rewritten only if there are new versions. ``CatalogTable`` can read it.
    """
    spark = requests_df.sparkSession
    VersionedTable(spark, rejected_dir).replace(find_invalid_requests(requests_df))

    table = VersionedTable(spark, catalog_dir)
    catalog_exists = table.current() is not None
    if catalog_exists:
        catalog_df = table.read(_STORED_SCHEMA)
    elif initial is None:
        catalog_df = empty_table(spark, _STORED_SCHEMA)
    else:
        catalog_df = initial.withColumn("added", F.lit(False))

    new_versions_df = assign_new_versions(catalog_df, requests_df).withColumn(
        "added", F.lit(True)
    )
    if not (catalog_exists and new_versions_df.isEmpty()):
        table.replace(catalog_df.unionByName(new_versions_df))
    return table.read(_STORED_SCHEMA)
