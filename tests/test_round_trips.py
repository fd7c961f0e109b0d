"""Encode/decode round-trip tests for generated strings, generated schemas and very large values."""

import random
from hashlib import sha256

from hypothesis import example, given, settings, strategies

from tests import model
from tests.avro_library import ReferenceAvroCodec
from tests.samples import (
    EDGE_CASE_VALUES,
    Message,
    collect_by_offset,
    catalog,
    messages,
    table,
    version,
)
from topicferry import formats
from topicferry.operators import decoding, encoding

PLAIN_FORMATS = [
    (formats.JsonFormat(), model.json_record, decoding.read_json),
    (formats.AvroFormat(), model.avro_record, decoding.read_avro),
]

# Generated values mix arbitrary text, arbitrary bytes and sequences that are special to an encoder.
SPECIAL_STRINGS = ["\\", '"', "\n", "$0", "u20AC", "€", "\x7f", "\x85", '", "Job": "']
TEXTS = strategies.text(max_size=8) | strategies.sampled_from(SPECIAL_STRINGS)
BYTE_FRAGMENTS = TEXTS.map(str.encode) | strategies.binary(max_size=4)
VALUES = strategies.none() | strategies.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join)


def generate_random_fields(rng):
    """Generate a supported schema with random field order, union order and type notation."""

    def generate_field_type(required, optional):
        branches = [required, *rng.sample(optional, rng.randrange(len(optional) + 1))]
        type_defs = [rng.choice([name, {"type": name}]) for name in branches]
        return rng.choice([type_defs[0], rng.sample(type_defs, len(type_defs))])

    fields = [
        (name, generate_field_type("string", ["null", "long", "bytes"]))
        for name in ("Name", "Job")
    ]
    extras = range(rng.randrange(5))
    fields += [
        (f"Extra{n}", generate_field_type("null", ["string", "long", "bytes"]))
        for n in extras
    ]
    return dict(rng.sample(fields, len(fields)))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(strategies.lists(VALUES, min_size=40, max_size=40))
@example(EDGE_CASE_VALUES)
def test_arbitrary_values_round_trip(spark, values):
    texts = [model.decode(value) for value in values]
    input_df = table(spark, messages(values)).repartition(2)
    for message_format, reference_encode, read in PLAIN_FORMATS:
        decoded_df = read(encoding.encode(input_df, message_format))
        assert collect_by_offset(decoded_df, "msg_value", "name") == [
            (reference_encode(text), text) for text in texts
        ]


def test_string_exceeding_default_json_parser_limit_round_trips(spark):
    length = 21_000_000
    text = "x" * length + "€" * 1000
    input_df = spark.range(length, length + 1, numPartitions=1).selectExpr(
        "binary(repeat('x', int(id)) || repeat('€', 1000)) AS msg_value"
    )
    for message_format, reference_encode, read in PLAIN_FORMATS:
        decoded_df = read(encoding.encode(input_df, message_format))
        digests = decoded_df.selectExpr(
            "sha2(msg_value, 256)", "sha2(name, 256)"
        ).collect()
        assert digests == [
            (
                sha256(reference_encode(text)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        ]


def test_random_schemas_match_reference_avro_encoding_and_round_trip(spark):
    rng = random.Random(12)
    versions, inputs, expected = [], [], []
    for schema_id in range(1, 121):
        fields = generate_random_fields(rng)
        reference_codec = ReferenceAvroCodec(spark, model.schema_text(fields))
        versions.append(version(1, schema_id, fields, f"{schema_id}-value"))
        for text in ["", "\0\2\4", "é" * 40] + [None] * ("null" in str(fields["Name"])):
            value = None if text is None else text.encode()
            inputs.append(
                Message(str(schema_id), msg_offset=len(inputs), msg_value=value)
            )
            body = reference_codec.encode(text, "PublishFramedAvroJob")
            expected.append((schema_id.to_bytes(5, "big") + body, "ok", text))
    catalog_df = catalog(spark, versions)

    framed_df = encoding.encode_framed_by_topic(table(spark, inputs), catalog_df)
    decoded_df = decoding.read_framed(framed_df.drop("schema_id", "status"), catalog_df)

    assert collect_by_offset(decoded_df, "msg_value", "status", "name") == expected
