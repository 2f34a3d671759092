"""Direct access to raw message payload text without parsing the whole schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Emergency transponder codes (hijack, radio failure, general emergency) as payload text.
EMERGENCY_SQUAWK_PATTERN = '"squawk": "7[567]00"'


def ends_with_object(text: Column) -> Column:
    """Whether a text that begins with a JSON object also ends with it, but for white space.

    Spark's JSON readers stop at the end of the first value. Where the first closing brace is the
    last character, the object ends there; any other text is read as the only member of a list.
    """
    shown = F.rtrim(text, F.lit(" \t\r\n"))
    return F.endswith(shown, F.lit("}")) & (
        (F.instr(shown, "}") == F.length(shown)) | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1))


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object; a null text is not."""
    return F.coalesce(ends_with_object(text) & F.json_object_keys(text).isNotNull(), F.lit(False))


def _json_path(field: str) -> str:
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def numbers_as_text(json: Column) -> Column:
    """JSON text with every number quoted, so that a reader keeps it as it was written.

    The text is cut into strings, numbers and what stands between them.
    """
    tokens = F.regexp_extract_all(json, F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+\-]*+|[^"0-9\-]++|.'), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t)), "")


def payload_field_lookup(messages: DataFrame, field: str = "squawk") -> DataFrame:
    """One top-level member of each payload as text.

    A string comes without quotes, a number or boolean as its JSON text; an absent
    member, JSON null or a payload that is not valid JSON gives null.
    """
    text = F.col("value").cast("string")
    path = _json_path(field)
    nested = F.get_json_object(text, path)
    value = F.when(is_one_object(text), F.when(nested.rlike(r"^[\[{]"), nested).otherwise(F.get_json_object(numbers_as_text(text), path)))
    return (messages.filter(F.col("value").isNotNull())
            .select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"), value.alias("field_value")))


def payload_search(messages: DataFrame, pattern: str = EMERGENCY_SQUAWK_PATTERN) -> DataFrame:
    """Messages whose payload text matches a regular expression anywhere (case-sensitive);
    broken JSON is searched as text too."""
    text = F.col("value").cast("string")
    return (messages.filter(F.col("value").isNotNull())
            .select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("key"),
                    text.alias("value"))
            .filter(F.col("value").rlike(pattern)))
