"""Lenient parsing of request bodies into typed JSON values.

Request bodies are JSON, but clients also send single-quoted strings and
unquoted names and strings.  Unquoted words and numbers are quoted first, which
keeps a number's text as it was written; then bodies are parsed on the JVM into
Spark's ``variant`` type, which tells strings, booleans, nulls, objects and
arrays apart.  The parser stops after the first value, so a body is parsed once
as the only element of an array and once as a member of an object: both parse
only when the body is exactly one complete value.

Parsing happens in stages - parse, type, then look at elements - each in its
own projection, so every body is parsed once and every element typed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options that admit single quotes and unquoted member names.
LENIENT_JSON = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}

# Strings, runs of anything but words, and words; the last branch keeps stray quotes and backslashes.
JSON_PIECES = (
    r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r"|[\s,:\[\]{}]++"
    r"|[^\s,:\[\]{}\"'\\]++"
    r"|."
)
JSON_WORDS = r"^(?!(?:true|false|null)$)[^\s,:\[\]{}\"'\\]+$"

# Variant type names of JSON numbers.
NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def is_scalar_key_type(t: Column) -> Column:
    """True for a string or number variant type name."""
    return (t == "STRING") | t.rlike(NUMBER_TYPES)


def is_key_like_type(t: Column) -> Column:
    """True for a string, number or boolean variant type name."""
    return is_scalar_key_type(t) | (t == "BOOLEAN")


def quoted_words(body: Column) -> Column:
    """The body with every unquoted word or number in double quotes."""
    pieces = F.regexp_extract_all(body, F.lit(f"(?s){JSON_PIECES}"), F.lit(0))
    return F.array_join(
        F.transform(pieces, lambda p: F.when(p.rlike(JSON_WORDS), F.concat(F.lit('"'), p, F.lit('"'))).otherwise(p)), ""
    )


def with_array_elements(df: DataFrame, body_col: str, out_col: str, keep: list[str]) -> DataFrame:
    """Add ``out_col``: the body's elements as ``array<variant>``.

    ``out_col`` is null when the body does not parse completely as a JSON array.
    """
    quoted = df.select(*keep, quoted_words(F.col(body_col)).alias("_q"))
    parsed = quoted.select(
        *keep,
        F.from_json(F.concat(F.lit("["), "_q", F.lit("]")), "variant", LENIENT_JSON).alias("_only"),
        F.from_json(F.concat(F.lit('{"v":'), "_q", F.lit("}")), "variant", LENIENT_JSON).alias("_member"),
    )
    typed = parsed.select(
        *keep,
        F.try_variant_get("_only", "$", "array<variant>").alias("_values"),
        F.try_variant_get("_member", "$.v", "variant").alias("_v"),
    )
    return typed.select(
        *keep,
        F.when(
            (F.size("_values") == 1) & F.schema_of_variant("_v").startswith("ARRAY"),
            F.try_variant_get(F.col("_v"), "$", "array<variant>"),
        ).alias(out_col),
    )


def element_types(elems: Column) -> Column:
    """Variant type name of every element."""
    return F.transform(elems, lambda e: F.schema_of_variant(e))


def element_texts(elems: Column) -> Column:
    """Text of every element: strings unescaped, numbers and booleans as written."""
    return F.transform(elems, lambda e: F.try_variant_get(e, "$", "string"))


def object_members(elems: Column, names: list[str]) -> Column:
    """Per element, the element type and each named member's type and text."""
    def one(e):
        fields = [F.schema_of_variant(e).alias("_t")]
        for name in names:
            member = F.try_variant_get(e, f"$.{name}", "variant")
            fields.append(F.schema_of_variant(member).alias(f"{name}_t"))
            fields.append(F.try_variant_get(e, f"$.{name}", "string").alias(name))
        return F.struct(*fields)

    return F.transform(elems, one)
