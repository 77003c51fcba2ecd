"""Readers for the landed tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The landed tables this library reads, with what each holds.
TABLES = {
    "org_metadata": "entity metadata documents, one XML document per entity and download",
    "manifest_lines": "attribute manifest files, one row per line",
    "response_pages": "landed RetrieveMultiple responses, one row per fetch",
    "key_lines": "key files, one row per line",
    "entity_records": "records decoded earlier, one row per record",
    "contact_replica": "typed contact replica as last loaded",
    "contact_changes": "change files for the contact replica, one row per changed version",
    "source_records": "the replica's contacts as decoded from their source org",
    "script_lines": "change scripts, one JSON command per row",
    "link_requests": "associate and disassociate requests",
    "execute_responses": "responses to write requests",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read table ``name`` as a stream of landed files.

    A table stored as a folder is streamed file by file as files land in it. A table
    stored as a single file is streamed from its parent folder, filtered to that
    file's name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
