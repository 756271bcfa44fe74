"""Checks of raw topic payloads against the declared event schema.

The declared fields come from the ``schema_rules`` table, a fixed list of a
few rows per dataset, read once when the plan is built. All per-record work
is Spark expressions over the JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.codec import payload_fields, payload_text, seconds_between
from telemetra.functions.labels import normalise_key

EVENT_DATASET = "device_event"
NUMBER_KINDS = r"^(DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT|DECIMAL)"


@dataclass(frozen=True)
class DeclaredField:
    name: str
    type: str
    required: bool
    allowed: tuple[str, ...] | None


def declared_fields(rules: DataFrame, dataset: str) -> list[DeclaredField]:
    """The declared fields of ``dataset``, in table order of field name."""
    rows = (rules.where(F.col("dataset") == F.lit(dataset))
            .select("field_name", "field_type", "required", "allowed_values")
            .dropDuplicates(["field_name"]).orderBy("field_name").collect())
    return [DeclaredField(r.field_name, r.field_type, bool(r.required),
                          tuple(r.allowed_values) if r.allowed_values is not None else None)
            for r in rows]


def payload_conformance(messages: DataFrame, fields: list[DeclaredField]) -> DataFrame:
    """Per declared field: objects checked, absent, JSON null, wrong type, not allowed.

    Only records whose value is a JSON object are checked. A number field
    holding anything but a number (NaN included as a number) has the wrong
    type; so does a string field holding anything but a string. Strings
    outside a field's allowed values are counted when it declares them.

    Each value is parsed once into a map of field name to variant, which
    keeps presence, JSON null and the JSON type of every field.
    """
    parsed_map = F.from_json(payload_text(F.col("value")), "map<string, variant>")
    parsed = (messages.select(F.explode_outer(F.array(parsed_map)).alias("_fields"))
              .where(F.col("_fields").isNotNull()))

    aggs: list[Column] = [F.count(F.lit(1)).alias("checked")]
    for f in fields:
        value = F.col("_fields")[f.name]
        present = F.map_contains_key("_fields", f.name)
        is_null = present & F.is_variant_null(value)
        kind = F.schema_of_variant(value)
        if f.type == "string":
            right_type = kind == F.lit("STRING")
        else:
            right_type = kind.rlike(NUMBER_KINDS)
        wrong = present & ~is_null & ~F.coalesce(right_type, F.lit(False))
        if f.allowed is not None and f.type == "string":
            text = F.variant_get(value, "$", "string")
            not_allowed = present & (kind == F.lit("STRING")) & ~text.isin(*f.allowed)
        else:
            not_allowed = F.lit(False)
        aggs += [F.count_if(~present).alias(f"{f.name}:absent"),
                 F.count_if(is_null).alias(f"{f.name}:null_value"),
                 F.count_if(wrong).alias(f"{f.name}:wrong_type"),
                 F.count_if(F.coalesce(not_allowed, F.lit(False))).alias(f"{f.name}:not_allowed")]
    totals = parsed.agg(*aggs)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("field_name"),
                 F.col("checked"),
                 *[F.col(f"`{f.name}:{m}`").alias(m)
                   for m in ("absent", "null_value", "wrong_type", "not_allowed")])
        for f in fields]))
    return totals.select(per_field.alias("r")).select("r.*")


def unexpected_payload_fields(messages: DataFrame, declared: list[str]) -> DataFrame:
    """Undeclared top-level field names: records holding each, and distinct keys."""
    names = (messages
             .select("key", F.explode(F.map_keys(payload_fields(F.col("value")))).alias("field_name"))
             .where(~F.col("field_name").isin(*declared)))
    return names.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("devices"))


def status_value_census(decoded: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Every distinct raw status (NULL included) with its count and whether it is declared."""
    return (decoded.groupBy("status").agg(F.count(F.lit(1)).alias("records"))
            .select("status", "records", F.col("status").isin(*allowed).alias("allowed")))


def implausible_event_times(decoded: DataFrame, ahead_seconds: float = 86_400.0,
                            behind_seconds: float = 30 * 86_400.0) -> DataFrame:
    """Object payloads whose event time is missing or far from the broker time.

    Expects ``partition``, ``offset``, broker ``timestamp`` and ``_object``
    (value is a JSON object) next to the decoded columns.
    """
    skew = seconds_between(F.col("timestamp"), F.col("event_time"))
    flagged = decoded.where(
        F.col("_object") & (F.col("event_time").isNull()
                            | (skew < F.lit(-ahead_seconds))
                            | (skew > F.lit(behind_seconds))))
    return flagged.select("partition", "offset", "device_id", "event_time",
                          skew.alias("skew_seconds"))


def key_variants(messages: DataFrame) -> DataFrame:
    """Distinct keys whose normal form (trimmed, lower-cased) another key shares."""
    keys = (messages.where(F.col("key").isNotNull())
            .select(F.col("key").cast("string").alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("normal_key", normalise_key(F.col("key"))))
    shared = F.count(F.lit(1)).over(Window.partitionBy("normal_key"))
    return (keys.withColumn("_variants", shared).where(F.col("_variants") > 1)
            .select("key", "normal_key", "records"))


def oversized_payloads(messages: DataFrame, limit: int = 1024) -> DataFrame:
    """Per key, records whose value is longer than ``limit`` bytes."""
    size = F.octet_length("value")
    return (messages.where(F.col("value").isNotNull() & (size > F.lit(limit)))
            .select(F.col("key").cast("string").alias("key"), size.alias("_bytes"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("records"),
                                F.max("_bytes").cast("long").alias("max_bytes"),
                                F.sum("_bytes").cast("long").alias("total_bytes")))
