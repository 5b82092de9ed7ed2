"""Fake Kafka and Elasticsearch connectors backed by local files.

Classes are defined inside functions so they are pickled by value and workers need not import this module.
"""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def sent(path: Path) -> list[dict]:
    """Read the rows written to a ``make_fake_message_source`` connector."""
    return [json.loads(line) for line in path.read_text().splitlines()]


def make_fake_message_source(timestamp: datetime) -> type[DataSource]:
    """Create a fake Kafka connector backed by the ``file`` option, or emitting one record per topic if unset."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, rows):
            self.records = [
                (
                    None,
                    row["value"].encode(),
                    row["topic"],
                    0,
                    offset,
                    timestamp,
                    self.headers(row),
                )
                for offset, row in enumerate(rows)
            ]

        def headers(self, row):
            return [
                (h["key"], h["value"].encode()) for h in row.get("headers", [])
            ] or None

        def initialOffset(self):
            return {"n": 0}

        def read(self, start):
            return iter(self.records[start["n"] :]), {"n": len(self.records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["n"] : end["n"]])

    class Writer(DataSourceWriter):
        def __init__(self, path):
            self.path = path

        def write(self, rows):
            with open(self.path, "a") as out:
                for row in rows:
                    print(
                        json.dumps(row.asDict(True), default=lambda raw: raw.decode()),
                        file=out,
                    )
            return WriterCommitMessage()

    class RecordFile(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, headers array<struct<key string, value binary>>"
            )

        def simpleStreamReader(self, schema):
            if "file" in self.options:
                return Reader(
                    map(json.loads, Path(self.options["file"]).read_text().splitlines())
                )
            topics = self.options["subscribe"].split(",")
            return Reader(
                {"topic": topic, "value": json.dumps({"id": topic})} for topic in topics
            )

        def writer(self, schema, overwrite):
            return Writer(self.options["file"])

    return RecordFile


def make_fake_document_store() -> type[DataSource]:
    """Create a fake Elasticsearch connector that upserts, deletes and reads documents.

    Each document is a JSON file under the ``folder`` option. Like an index without a mapping, it
    stores timestamps as epoch milliseconds and omits always-null fields from the schema.
    """
    spark_types = {str: "string", int: "bigint", float: "double"}

    def load_documents(options):
        return [
            json.loads(file.read_text()) for file in Path(options["folder"]).iterdir()
        ]

    class Reader(DataSourceReader):
        def __init__(self, rows):
            self.rows = rows

        def read(self, partition):
            return iter(self.rows)

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            write_nulls = self.options["es.spark.dataframe.write.null"] == "true"
            for row in rows:
                encoded_id = row[self.options["es.mapping.id"]].encode().hex()
                file = Path(self.options["folder"], f"id-{encoded_id}")
                if self.options["es.write.operation"] == "delete":
                    file.unlink()
                    continue
                fields = json.loads(file.read_text()) if file.exists() else {}
                fields |= {
                    k: v
                    for k, v in row.asDict().items()
                    if write_nulls or v is not None
                }
                file.write_text(
                    json.dumps(fields, default=lambda t: int(t.timestamp() * 1000))
                )
            return WriterCommitMessage()

    class DocumentStore(DataSource):
        def schema(self):
            fields = {"currency": "string"}
            for document in load_documents(self.options):
                fields |= {
                    k: spark_types[type(v)]
                    for k, v in document.items()
                    if v is not None
                }
            return ", ".join(
                f"`{name}` {data_type}" for name, data_type in sorted(fields.items())
            )

        def reader(self, schema):
            return Reader(
                [
                    tuple(map(document.get, schema.names))
                    for document in load_documents(self.options)
                ]
            )

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return DocumentStore
