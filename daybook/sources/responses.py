"""Parse and validate exchange-rate API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.filesystem import escape_glob

RESPONSES_SCHEMA = "response_id bigint, fetch_date date, http_status int, body string"

HTTP_OK = 200

_NUMBER_TYPES = "BIGINT|DECIMAL|DOUBLE"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPER_SCHEMA = "body struct<conversion_rates: string>, _corrupt_record string"
# Variants preserve JSON types, so the string "1.5" is not accepted as a rate.
_BODY_SCHEMA = (
    "result variant, `error-type` variant, conversion_rates map<string, variant>"
)

# Spark's JSON parsers ignore trailing content after the first value. Such content can't be valid
# inside both an object and an array, so the body is parsed wrapped in each to detect it.
_IS_SINGLE_OBJECT_SQL = """
    wrapped.body IS NOT NULL AND wrapped._corrupt_record IS NULL
    AND json_array_length('[' || body || ']') <=> 1
"""
# Deduplicate currency codes, keeping the last occurrence.
_DEDUPLICATED_RATES_SQL = """
    CASE WHEN size(array_distinct(codes)) = size(codes) THEN conversion_rates
         ELSE map_from_entries(filter(
             map_entries(conversion_rates),
             (quote, place) -> NOT array_contains(slice(codes, place + 2, size(codes)), quote.key)
         ))
    END
"""
_HAS_VALID_RATES_SQL = f"""
    startswith(wrapped.body.conversion_rates, '{{')
    AND schema_of_variant(to_variant_object(map_values(quotes)))
        RLIKE '^ARRAY<({_NUMBER_TYPES}|VOID)'
"""
_REJECTION_REASON_SQL = f"""
    CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
         WHEN NOT is_object THEN 'bad_json'
         WHEN http_status != {HTTP_OK} THEN 'http_error'
         WHEN try_cast(result AS string) IS DISTINCT FROM 'success' THEN 'not_success'
         WHEN ({_HAS_VALID_RATES_SQL}) IS NOT TRUE THEN 'no_rates'
    END
"""


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per API call."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(escape_glob(path))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the rejection `reason` (null if accepted), the `error_type` and the `rates` map."""
    # An object read as a string starts with a brace. Pad JSON strings that also start with one so
    # they aren't mistaken for objects.
    padded_body = F.regexp_replace("body", r'"(?=\{|\\u007[bB])', '" ')
    wrapped = F.from_json(
        F.concat(F.lit('{"body":'), padded_body, F.lit("}")),
        _WRAPPER_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    parsed_body = F.from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    return (
        responses.withColumns({"wrapped": wrapped, "members": parsed_body})
        .selectExpr("*", "members.*", "map_keys(members.conversion_rates) AS codes")
        .withColumns(
            {
                "is_object": F.expr(_IS_SINGLE_OBJECT_SQL),
                "quotes": F.expr(_DEDUPLICATED_RATES_SQL),
            }
        )
        .select(
            *responses.columns,
            F.expr(f"{_REJECTION_REASON_SQL} AS reason"),
            F.when(F.col("is_object"), json_string(F.col("error-type"))).alias(
                "error_type"
            ),
            F.expr("try_cast(quotes AS map<string, double>) AS rates"),
        )
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is an integral JSON number, otherwise return null."""
    int_value = value.try_cast("bigint")
    is_number = F.schema_of_variant(value).rlike(f"^({_NUMBER_TYPES})")
    return F.when(is_number & (value.try_cast("double") == int_value), int_value)
