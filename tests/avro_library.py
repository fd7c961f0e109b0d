"""Wrapper around Spark's bundled Java Avro library, used as a reference in format tests."""


class ReferenceAvroCodec:
    """Builds and binary-encodes Avro records for a single schema."""

    def __init__(self, spark, schema_json):
        self.jvm = spark._jvm
        self.avro = self.jvm.org.apache.avro
        self.schema = self.avro.Schema.Parser().parse(schema_json)

    def record(self, name, job):
        record = self.avro.generic.GenericData.Record(self.schema)
        record.put("Name", name)
        record.put("Job", job)
        return record

    def encode(self, name, job):
        stream = self.jvm.java.io.ByteArrayOutputStream()
        encoder = self.avro.io.EncoderFactory.get().directBinaryEncoder(stream, None)
        self.avro.generic.GenericDatumWriter(self.schema).write(
            self.record(name, job), encoder
        )
        return stream.toByteArray()
