"""Detect schema drift by comparing each source's messages with the expected event schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.functions import json_objects as js
from paychron.functions.expressions import literal_map
from paychron.operators.decoding import OPTIONAL_KEYS, REQUIRED_KEYS, TIME_KEYS
from paychron.operators.rows import with_columns_evaluated_once
from paychron.schemas import STRING, build_schema
from paychron.vocabulary import DEFAULT_VOCABULARY, Vocabulary

ALLOWED_TYPES = {
    **dict.fromkeys(REQUIRED_KEYS, ["string"]),
    **dict.fromkeys(TIME_KEYS, ["integer"]),
    **dict.fromkeys(OPTIONAL_KEYS, ["string", "null"]),
    "metadata": ["object"],
}


def schema_drift(
    messages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Report counts, first and last seen times and compatibility per source, field and JSON type.

    Includes every payload that is a single strict JSON object, even if it fails to decode. Missing
    required fields have type 'absent'. Adding a field is the only change compatible with readers.
    """
    payload = F.col("payload")
    parsed = with_columns_evaluated_once(
        messages, sent=js.parse_object(payload, build_schema(source_system=STRING))
    )
    typed = with_columns_evaluated_once(
        parsed.where("sent IS NOT NULL"), types=js.value_types(payload)
    )
    missing_keys = F.array_except(F.lit(list(REQUIRED_KEYS)), F.map_keys("types"))
    absent_types = F.map_from_entries(
        F.transform(missing_keys, lambda key: F.struct(key, F.lit("absent")))
    )
    source = F.col("sent.source_system")
    fields = typed.select(
        "arrived_at",
        F.when(source.isin(*vocabulary.sources), source)
        .otherwise("OTHER")
        .alias("source_group"),
        F.explode(F.map_concat("types", absent_types)).alias("field_name", "json_type"),
    )

    allowed_types = literal_map(ALLOWED_TYPES)[F.col("field_name")]
    drift_status = (
        F.when(F.col("json_type") == "absent", "removed")
        .when(allowed_types.isNull(), "added")
        .when(F.array_contains(allowed_types, F.col("json_type")), "conforms")
        .otherwise("retyped")
    )
    return (
        fields.groupBy("source_group", "field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
        .withColumn("verdict", drift_status)
        .withColumn("compatible", F.col("verdict").isin("added", "conforms"))
    )
