"""Locate and read tokenizer definitions in the `tokenizers` JSON format."""

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from playshelf.sources.folder import Folder


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to `file_name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{file_name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a definition from a URL or driver-local path. Executors receive it with their tasks."""
    url = path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    folder, _, name = url.rpartition("/")
    return Folder(spark, folder).read(name)
