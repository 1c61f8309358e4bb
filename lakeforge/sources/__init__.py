"""Sources and sinks: versioned lake tables, Parquet files, JDBC databases and change topics."""

from lakeforge.sources.files import read_input, read_parquet, table_path, write_parquet
from lakeforge.sources.lake import Lake, LakeTable
from lakeforge.sources.topic import TopicSource

__all__ = ["Lake", "LakeTable", "TopicSource",
            "read_input",
           "read_parquet", "table_path", "write_parquet"]
