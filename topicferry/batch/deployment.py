"""Run all jobs in a deployment over stored messages.

Both entry points write two tables under ``output_dir``: first ``refused_jobs``, with a ``reason``
for each rejected job, and then ``messages``, partitioned by ``out_topic``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry import defaults, formats
from topicferry.operators import routing
from topicferry.operators.catalog import SchemaRefused, get_latest_writer_schema
from topicferry.sinks.tables import VersionedTable, replace_table

_log = logging.getLogger(__name__)


def run_jobs(
    messages_df: DataFrame,
    configs_df: DataFrame,
    catalog_df: DataFrame,
    output_dir: str,
    subject: str = defaults.SUBJECT,
) -> DataFrame:
    """Run every configured job on its input topic.

    A job is rejected if its kind is unknown, or if it is 'framed' and the subject has no usable
    latest schema. The remaining jobs still run.
    """
    kind = F.col("job_kind")
    reason = F.when(
        kind.isNull() | ~kind.isin(*formats.JOB_KINDS), "The job kind is unknown."
    )
    try:
        schema = get_latest_writer_schema(catalog_df, subject)
    except SchemaRefused as error:
        schema = None
        reason = reason.when(kind == formats.FRAMED, str(error))

    jobs_df = routing.with_default_arguments(configs_df).withColumn("reason", reason)
    routed_df = routing.route_to_jobs(
        messages_df, _report_rejected_jobs(jobs_df, output_dir), schema
    )
    return replace_table(routed_df, f"{output_dir}/messages", ["status", "out_topic"])


def run_cascade(
    messages_df: DataFrame, configs_df: DataFrame, output_dir: str
) -> DataFrame:
    """Run the 'modify' and 'json' jobs as a DAG, passing each job's output downstream.

    Jobs in a cycle would never finish and are rejected. Each message produces one row per
    ``route``, the IDs of the jobs that processed it.
    """
    text_jobs_df = configs_df.filter(
        F.col("job_kind").isin(formats.MODIFY, formats.JSON)
    )
    jobs_df = routing.with_default_arguments(text_jobs_df)
    cyclic_job_ids, routes = routing.plan_cascade(jobs_df)
    reason = F.when(
        F.col("job_id").isin(cyclic_job_ids),
        "The job's output leads back to its input.",
    )
    _report_rejected_jobs(jobs_df.withColumn("reason", reason), output_dir)
    routed_df = routing.apply_routes(messages_df, routes)
    return replace_table(routed_df, f"{output_dir}/messages", ["out_topic"])


def _report_rejected_jobs(jobs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write jobs with a rejection ``reason`` to ``refused_jobs`` and return the valid jobs."""
    report_table = VersionedTable(jobs_df.sparkSession, f"{output_dir}/refused_jobs")
    rejected_df = jobs_df.filter(F.isnotnull("reason"))
    report_table.replace(rejected_df)
    if not rejected_df.isEmpty():
        _log.warning(
            "Some jobs are refused. The table %s says why.", report_table.current()
        )
    return jobs_df.filter(F.isnull("reason")).drop("reason")
