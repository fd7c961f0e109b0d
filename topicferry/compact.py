"""Merge the batches of folder topics, or of an archive, and print the paths that are now spare."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from topicferry.sinks.topics import FolderSink


def main(argv: Sequence[str] | None = None) -> None:
    """Compact batches and print the superseded paths without deleting them.

    Safe to run with concurrent readers and writers.
    """
    parser = argparse.ArgumentParser(prog="topicferry-compact", description=__doc__)
    parser.add_argument("folder", help="a job's --output-dir, or an archive")
    folder = parser.parse_args(argv).folder
    spark = SparkSession.builder.appName("topicferry compact").getOrCreate()
    for path in FolderSink(folder).compact(spark):
        print(path)


if __name__ == "__main__":
    main()
