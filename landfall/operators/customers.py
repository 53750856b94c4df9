"""The customer dimension and customer data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import utf16_units
from landfall.operators.scan import sequence_within_key
from landfall.records import TARGET_TEXT_UNITS

ARRIVAL = ["landed_at", "file_path", "line_no"]


def latest_customers(customers: DataFrame) -> DataFrame:
    """Last version of each id in arrival order, and how many versions it had.

    ``max_by`` on the arrival order is a partial aggregation: each task keeps one
    row per id before the shuffle, however many versions a hot id has.
    """
    return customers.groupBy("id").agg(
        F.max_by(F.struct("name", "city", "landed_at"), F.struct(*ARRIVAL)).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    ).select("id", "v.name", "v.city", "v.landed_at", "versions")


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every good customer line as a version, numbered per id in arrival order,
    valid from its landing until the next version's landing (null for the last)."""
    numbered = sequence_within_key(customers, "id", ["landed_at", "file_path"])
    return numbered.select(
        "id",
        F.col("seq").cast("int").alias("version"),
        "name",
        "city",
        F.col("landed_at").alias("valid_from"),
        F.col("next_prefix.landed_at").alias("valid_to"),
        "file_path",
        "line_no",
    )


def customer_changes(versions: DataFrame) -> DataFrame:
    """For each version above 1, which of name and city changed from the previous.

    The previous version is found by an equi-join on (id, version - 1), which
    hashes on both columns, so a customer with many versions is not one task.
    """
    cur = versions.alias("cur")
    prev = versions.select(
        "id", (F.col("version") + 1).alias("version"), F.col("name").alias("p_name"),
        F.col("city").alias("p_city"),
    ).alias("prev")
    joined = cur.join(prev, ["id", "version"])
    name_changed = F.col("name") != F.col("p_name")
    city_changed = F.col("city") != F.col("p_city")
    changed = (
        F.when(name_changed & city_changed, F.lit("both"))
        .when(name_changed, F.lit("name"))
        .when(city_changed, F.lit("city"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "id",
        "version",
        F.col("valid_from").alias("landed_at"),
        changed.alias("changed"),
        "file_path",
        "line_no",
    )


def oversize_values(customers: DataFrame) -> DataFrame:
    """Good customer lines whose name or city exceeds the target's text width."""
    sized = customers.select(
        "id",
        "file_path",
        "line_no",
        utf16_units("name").alias("name_units"),
        utf16_units("city").alias("city_units"),
    )
    return sized.filter(
        (F.col("name_units") > TARGET_TEXT_UNITS) | (F.col("city_units") > TARGET_TEXT_UNITS)
    )


def incomplete_customers(customers: DataFrame) -> DataFrame:
    """Good customer lines with an empty name, city or both."""
    no_name = F.col("name") == ""
    no_city = F.col("city") == ""
    missing = (
        F.when(no_name & no_city, F.lit("both"))
        .when(no_name, F.lit("name"))
        .when(no_city, F.lit("city"))
    )
    return customers.filter(no_name | no_city).select(
        "id", "file_path", "line_no", missing.alias("missing")
    )


def idle_customers(latest: DataFrame, orders: DataFrame) -> DataFrame:
    """Current customers without any good order line.

    Order keys are de-duplicated first (partially, in every task), so a hot key
    reaches the anti join as one row per task.
    """
    ordering = orders.select(F.col("customer_id").alias("id")).distinct()
    return latest.join(ordering, "id", "left_anti").select("id", "name", "city", "landed_at")


def merge_dimension(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of good customer lines into the current-customer table by id.

    Batches arrive in landing order, so a batch's last version of an id is newer
    than the stored one and replaces it; ``versions`` adds up. Ids absent from
    the batch stay as they are.
    """
    incoming = latest_customers(batch).alias("b")
    stored = current.alias("s")
    has_new = F.col("b.id").isNotNull()
    return stored.join(incoming, F.col("s.id") == F.col("b.id"), "full").select(
        F.coalesce(F.col("b.id"), F.col("s.id")).alias("id"),
        F.when(has_new, F.col("b.name")).otherwise(F.col("s.name")).alias("name"),
        F.when(has_new, F.col("b.city")).otherwise(F.col("s.city")).alias("city"),
        F.when(has_new, F.col("b.landed_at")).otherwise(F.col("s.landed_at")).alias("landed_at"),
        (F.coalesce(F.col("s.versions"), F.lit(0)) + F.coalesce(F.col("b.versions"), F.lit(0)))
        .cast("long")
        .alias("versions"),
    )


def merge_history(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of good customer lines into the customer history table.

    New versions are numbered after the id's stored versions, in arrival order;
    the id's open version is closed at the first new version's landing time.
    """
    fresh = customer_versions(batch)
    first_new = fresh.filter(F.col("version") == 1).select(
        "id", F.col("valid_from").alias("_close_at")
    )
    stored_max = current.groupBy("id").agg(F.max("version").alias("_max"))
    numbered = fresh.join(stored_max, "id", "left").select(
        "id",
        (F.col("version") + F.coalesce(F.col("_max"), F.lit(0))).cast("int").alias("version"),
        "name",
        "city",
        "valid_from",
        "valid_to",
        "file_path",
        "line_no",
    )
    closed = current.join(first_new, "id", "left").select(
        "id",
        "version",
        "name",
        "city",
        "valid_from",
        F.when(F.col("valid_to").isNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        "file_path",
        "line_no",
    )
    return closed.unionByName(numbered)
