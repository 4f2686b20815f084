"""Publishing the loaded star to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 mode: str = "append", batch_size: int = 10_000, partitions: int = 8) -> None:
    """Insert each DataFrame into the table of the same name.

    Dimensions go first so that facts never refer to missing members; each
    table is written by ``partitions`` parallel connections in batches of
    ``batch_size`` rows."""
    order = ["events_dict", "actors", "repos", "fact_events"]
    names = [n for n in order if n in tables] + [n for n in tables if n not in order]
    for name in names:
        (tables[name].repartition(partitions).write.mode(mode)
            .option("batchsize", batch_size).jdbc(url, name, properties=properties))
