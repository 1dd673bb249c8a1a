"""Locate and read vocabulary files for public tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any Spark-supported file system, defaulting to ``$TOKENIZER_DIR/<default_name>``.

    The file is read on the driver and later broadcast, so executors do not need a local copy.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
            )
        path = "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], default_name)
        )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
