"""Default values for job arguments."""

# Prefix relay job.
RELAY_INPUT_TOPIC = "transactions"
RELAY_OUTPUT_TOPIC = "fraud"
RELAY_BROKER = "kafka:9092"
RELAY_JOB_NAME = "PrefixRelayJob"

# The three record publishers. Their job names are written to the Job field of every record.
PUBLISH_INPUT_TOPIC = "stream-in"
PUBLISH_OUTPUT_TOPIC = "stream-out"
PUBLISH_BROKER = "broker:9092"
JSON_JOB_NAME = "PublishJsonJob"
AVRO_JOB_NAME = "PublishAvroJob"
FRAMED_JOB_NAME = "PublishFramedAvroJob"

# Schema Registry settings for the framed publisher. The subject is independent of the output topic.
SUBJECT = "stream-out-value"
REGISTRY_URL = "http://schema-registry:8081"

# Maximum message size accepted by an output topic.
MAX_MESSAGE_BYTES = 1024 * 1024
