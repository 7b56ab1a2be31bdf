"""Strict, schemaless JSON parsing using Spark's VARIANT type.

Payload structure varies by row: the same path may hold a string or an object, or be missing.
Path lookups therefore never raise. Missing values and type mismatches return null or an empty
array, as does any lookup in a document that is not entirely valid JSON.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.reuse import reused

_DOCUMENT_COLUMN = "_document"
_WRAPPED_COLUMN = "_wrapped"
_END_SENTINEL = "end of document"

# Matches a flat JSON object of strings with no escapes and no whitespace between tokens.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}:{_PLAIN_STRING}"
PLAIN_OBJECT = rf"\A\{{(?:{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+)?\}}\z"


@dataclass(frozen=True, eq=False)
class JsonPath:
    """A JSON path into a VARIANT column."""

    variant: Column
    path: str = "$"

    def key(self, name: str) -> JsonPath:
        """Return the path to a literal key, which may contain dots and slashes."""
        return JsonPath(self.variant, f'{self.path}["{name}"]')

    def at(self, dotted_path: str) -> JsonPath:
        """The nested member at a path such as `request.query`."""
        return JsonPath(self.variant, f"{self.path}.{dotted_path}")

    def cast(self, data_type: str) -> Column:
        """Cast to a Spark type, or return null. Objects and arrays cast to string as JSON."""
        return F.try_variant_get(self.variant, self.path, data_type)

    def text(self) -> Column:
        """Return a scalar value as a string, or null for objects and arrays."""
        # Only strings cast to binary, and no object or array casts to double.
        literal = F.when(self.cast("double").isNotNull(), self.cast("string"))
        return F.coalesce(self.cast("binary").cast("string"), literal)

    def as_json(self) -> Column:
        """Serialize the value as JSON, returning null if it is missing or a JSON null."""
        return F.nullif(F.to_json(self.cast("variant")), F.lit("null"))

    def equals(self, word: str) -> Column:
        """Check null-safe equality with `word`, returning false if the value is missing."""
        return self.cast("string").eqNullSafe(word)

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return self.cast("struct<>").isNotNull()

    def in_valid_document(self) -> Column:
        """Check whether the source document is valid JSON."""
        return self.variant.isNotNull()

    def elements(self, array_path: str, fields_ddl: str = "") -> Column:
        """Flatten the elements at a path such as `replies[].content.parts[]`, preserving order.

        Each element is a struct with the schema `fields_ddl`, or null if it is not an object.
        Where an array is expected, any other value is treated as an empty array. All levels are
        read in a single cast to avoid copying nested documents.
        """
        outer_path, *inner_paths = (
            segment.split(".") for segment in array_path.removesuffix("[]").split("[].")
        )
        data_type = f"array<struct<{fields_ddl}>>"
        for field_names in reversed(inner_paths):
            struct_prefix = "".join(f"struct<{name}: " for name in field_names)
            data_type = f"array<{struct_prefix}{data_type}{'>' * len(field_names)}>"
        values = self.at(".".join(outer_path)).cast(data_type)
        for field_names in inner_paths:
            values = F.flatten(F.array_compact(reduce(getitem, field_names, values)))
        return F.coalesce(values, F.array())

    def texts(self, array_path: str, field_name: str) -> Column:
        """Return the `text()` of `field_name` for each element at `array_path`."""
        elements = self.elements(array_path, f"{field_name}: variant")
        return F.transform(
            elements, lambda element: JsonPath(element[field_name]).text()
        )


@reused
def document() -> JsonPath:
    """Return the root of the document that `with_json_fields` parses for each row."""
    return JsonPath(F.col(_DOCUMENT_COLUMN), "$[0]")


@reused
def text_of(key: str) -> Column:
    """Return the value of a top-level key in `document()` as a string."""
    return document().key(key).text()


def with_json_fields(
    df: DataFrame, column: str, fields: dict[str, Column]
) -> DataFrame:
    """Parse a JSON column once per row and add `fields`, which are expressions over `document()`.

    The document passes through a one-element `explode`, because Catalyst would otherwise inline
    the parse into every filter on a field. Filters on other columns are still pushed down to the
    scan, and unused fields are pruned.
    """
    return (
        df.selectExpr("*", f"{_parse_wrapped_sql(column)} AS {_WRAPPED_COLUMN}")
        .selectExpr(
            "*",
            f"explode(array({_check_sentinel_sql(_WRAPPED_COLUMN)})) AS {_DOCUMENT_COLUMN}",
        )
        .withColumns(fields)
        .drop(_WRAPPED_COLUMN, _DOCUMENT_COLUMN)
    )


@reused
def label_of(column: str, key: str) -> Column:
    """Extract the string value of `key` from a small JSON object of labels.

    Nearly all such objects are compact and free of escapes, so they take a substring fast path.
    Any other input falls back to full parsing.
    """
    text, key_prefix = F.col(column), f'"{key}":"'
    substring = F.substring_index(F.substring_index(text, key_prefix, -1), '"', 1)
    parsed_value = (
        JsonPath(F.expr(_check_sentinel_sql(_parse_wrapped_sql(column))), "$[0]")
        .key(key)
        .text()
    )
    fast_path_value = F.when(text.contains(key_prefix), substring)
    return F.when(text.rlike(PLAIN_OBJECT), fast_path_value).otherwise(parsed_value)


@reused
def may_mention(column: str, word: str) -> Column:
    """Build a prefilter that is false only if no JSON key or string can equal the ASCII `word`.

    Searching the raw bytes is much cheaper than parsing them. The only other way to encode the
    word is with Unicode escapes, so documents containing such escapes always pass.
    """
    text = F.col(column)
    return text.contains(f'"{word}"') | text.contains("\\u00")


def document_sql(column: str) -> str:
    """Build SQL for a VARIANT with the parsed document at `$[0]`, or null for invalid JSON."""
    return f"transform(array({_parse_wrapped_sql(column)}), wrapped -> {_check_sentinel_sql('wrapped')})[0]"


def with_document_sql(relation: str, json_expr: str, alias: str) -> str:
    """Build a FROM clause that adds parsed `json_expr` to `relation`, like `with_json_fields`."""
    subquery = f"(SELECT *, {_parse_wrapped_sql(json_expr)} AS {_WRAPPED_COLUMN} FROM {relation})"
    return f"{subquery} LATERAL VIEW explode(array({_check_sentinel_sql(_WRAPPED_COLUMN)})) AS {alias}"


def _parse_wrapped_sql(column: str) -> str:
    """Build SQL that parses the JSON as the first element of an array, followed by a sentinel."""
    return f"""try_parse_json(concat('[', {column}, ',"{_END_SENTINEL}"]'))"""


def _check_sentinel_sql(wrapped: str) -> str:
    """Build SQL that checks the sentinel to reject trailing input, which Spark's parser ignores."""
    return f"if(try_variant_get({wrapped}, '$[1]', 'string') = '{_END_SENTINEL}', {wrapped}, NULL)"
