"""Appending joined rows to the relational target over JDBC.

Connection settings come from a checked job profile; a missing, blank or
non-numeric setting stops the job before anything is written. Rows the target
cannot hold (text over 255 UTF-16 units) are returned for quarantine instead of
failing the insert. Writes are batched by ``batch.size`` rows per insert, with
one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.records import TARGET_COLUMNS
from landfall.sinks.tables import split_storable
from landfall.sources.settings import CONNECTION_SETTINGS, SettingsError

TARGET_TABLE = "dbo.CustomerOrder"


def jdbc_options(settings: dict) -> dict:
    """Spark JDBC writer options from a profile's checked settings."""
    for name in CONNECTION_SETTINGS:
        if not settings.get(name):
            raise SettingsError(f"setting {name} is missing or blank")
    return {
        "url": settings["jdbc.url"],
        "driver": settings["jdbc.driver"],
        "user": settings["jdbc.username"],
        "password": settings["jdbc.password"],
        "dbtable": TARGET_TABLE,
        "batchsize": str(int(settings["batch.size"])),
    }


def append_rows(rows: DataFrame, settings: dict, partitions: int | None = None) -> DataFrame:
    """Append storable rows to the target over JDBC; return the rows set aside."""
    options = jdbc_options(settings)
    good, oversize = split_storable(rows.select(*TARGET_COLUMNS))
    if partitions:
        good = good.repartition(partitions)
    good.write.format("jdbc").options(**options).mode("append").save()
    return oversize
