"""Route messages to multiple jobs defined in a configuration table.

Job configurations are joined to the messages, so the messages are read once regardless of the
number of jobs.
"""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topicferry import defaults, formats
from topicferry.functions.json_text import json_suffix, json_record_with_suffix
from topicferry.functions.text import add_prefix
from topicferry.operators.encoding import POSITION_COLUMNS, with_status, with_text
from topicferry.operators.lookup import lookup_join

_JSON_ENDING = (
    f"if(job_kind = '{formats.JSON}', {json_suffix('job_name')}, NULL) AS ending"
)

# Cascades are planned in driver memory. Each route copies a whole topic, so real workloads stay
# far below this limit.
MAX_ROUTES = 50_000

_ROUTE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "out_topic": pa.string(),
        "route": pa.string(),
        "hops": pa.int32(),
        "endings": pa.list_(pa.string()),
    }
)


def with_default_arguments(configs: DataFrame) -> DataFrame:
    """Replace each job's null arguments with defaults. Empty strings are preserved."""
    is_relay = F.col("job_kind") == formats.MODIFY
    default_args = {
        "input_topic": (defaults.RELAY_INPUT_TOPIC, defaults.PUBLISH_INPUT_TOPIC),
        "output_topic": (defaults.RELAY_OUTPUT_TOPIC, defaults.PUBLISH_OUTPUT_TOPIC),
        "job_name": (defaults.RELAY_JOB_NAME, defaults.JSON_JOB_NAME),
    }
    return configs.withColumns(
        {
            name: F.coalesce(
                name, F.when(is_relay, relay_default).otherwise(publisher_default)
            )
            for name, (relay_default, publisher_default) in default_args.items()
        }
    )


def route_to_jobs(
    messages: DataFrame, jobs: DataFrame, schema: formats.WriterSchema | None
) -> DataFrame:
    """Fan out each message to every job that consumes its topic, without chaining jobs.

    Jobs must have a known kind and all arguments set; ``schema`` may be None if no job is 'framed'.
    Returns one row per job and message, with ``out_topic``, ``status`` and the encoded
    ``msg_value``, which is null for 'null_refused'.
    """
    static_formats = [formats.PrefixFormat(), formats.AvroFormat()]
    if schema is not None:
        static_formats.append(formats.FramedFormat(schema))
    value_exprs = {fmt.kind: fmt.encode("text") for fmt in static_formats}
    value_exprs[formats.JSON] = f"binary({json_record_with_suffix('text', 'ending')})"
    cases = " ".join(f"WHEN '{kind}' THEN {expr}" for kind, expr in value_exprs.items())

    consumers = jobs.selectExpr(
        "job_id",
        "job_kind",
        "input_topic AS topic",
        "output_topic AS out_topic",
        _JSON_ENDING,
    )
    return with_status(
        with_text(lookup_join(messages, consumers, ["topic"]))
        .withColumn("msg_value", F.expr(f"CASE job_kind {cases} END"))
        .select("job_id", *POSITION_COLUMNS, "msg_time", "out_topic", "msg_value")
    )


def plan_cascade(jobs: DataFrame) -> tuple[list[int], DataFrame]:
    """Return the IDs of jobs that are part of a cycle, and the routes through the remaining jobs.

    A route is a chain of one or more jobs from ``topic`` to ``out_topic``. ``route`` holds the job
    IDs, ``hops`` the number of jobs, and ``endings`` the record suffix of each JSON job.
    """
    edges = jobs.selectExpr("job_id", "input_topic", "output_topic", _JSON_ENDING)
    edges = _enforce_route_limit(edges.take(MAX_ROUTES + 1))
    consumers = defaultdict(list)
    for job in edges:
        consumers[job.input_topic].append(job)
    cyclic_ids = {
        job.job_id
        for job in edges
        if _is_reachable(job.output_topic, job.input_topic, consumers)
    }

    chains = [(job,) for job in edges if job.job_id not in cyclic_ids]
    for chain in chains:
        next_jobs = (
            job
            for job in consumers[chain[-1].output_topic]
            if job.job_id not in cyclic_ids
        )
        _enforce_route_limit(chains).extend((*chain, job) for job in next_jobs)
    routes = [
        {
            "topic": chain[0].input_topic,
            "out_topic": chain[-1].output_topic,
            "route": ">".join(str(job.job_id) for job in chain),
            "hops": len(chain),
            "endings": [job.ending for job in chain],
        }
        for chain in chains
    ]
    return sorted(cyclic_ids), jobs.sparkSession.createDataFrame(
        pa.Table.from_pylist(routes, _ROUTE_SCHEMA)
    )


def apply_routes(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Transform each message along every route of 'modify' and 'json' jobs from its topic.

    All steps of a route run within one task, so no intermediate topic is read back.
    """
    json_record = json_record_with_suffix("carried", "ending")
    merge_fn = f"(carried, ending) -> if(ending IS NULL, {add_prefix('carried')}, {json_record})"
    value = F.expr(f"binary(aggregate(endings, text, {merge_fn}))")
    return with_text(lookup_join(messages, routes, ["topic"])).select(
        *POSITION_COLUMNS,
        "msg_time",
        "route",
        "hops",
        "out_topic",
        value.alias("msg_value"),
    )


def _is_reachable(source: str, target: str, consumers: Mapping[str, list[Row]]) -> bool:
    visited, frontier = set(), {source}
    while frontier and target not in frontier:
        visited |= frontier
        frontier = {
            job.output_topic for topic in frontier for job in consumers[topic]
        } - visited
    return bool(frontier)


def _enforce_route_limit(routes: list) -> list:
    if len(routes) > MAX_ROUTES:
        raise ValueError(f"The jobs form more than {MAX_ROUTES} routes.")
    return routes
