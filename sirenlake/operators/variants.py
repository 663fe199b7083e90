"""Flatten semi-structured variant data without a predefined schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.frames import union_by_name
from sirenlake.operators.materialize import materialize_with_metrics

# JSON type names for the non-numeric variant types.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def flatten_variant(df: DataFrame, variant_col: str) -> DataFrame:
    """Flatten a variant column to one row per leaf, at any depth, keeping the other columns.

    A leaf is a scalar, an empty object or an empty array. Each has a JSON Pointer (`path`) and a
    JSON type (`kind`). Strings and booleans populate `text_value`; numbers populate `number_value`.
    """
    other_cols = [name for name in df.columns if name != variant_col]
    nodes = df.withColumns(
        {"path": F.lit(""), "children": _children(F.col(variant_col))}
    )
    leaves = []
    has_children = F.size("children") > 0
    json_type = F.col("kind")
    value = F.col("value")
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes.select(*other_cols, "path", F.inline("children")).select(
                *other_cols,
                F.concat_ws("/", "path", _escape_json_pointer(F.col("key"))).alias(
                    "path"
                ),
                _json_type(value).alias("kind"),
                _children(value).alias("children"),
                value,
            ),
            inner=F.count_if(has_children),
        )
        leaves.append(nodes.filter(~has_children))
        if not metrics["inner"]:
            break
    return union_by_name(leaves).select(
        *other_cols,
        "path",
        json_type,
        F.when(json_type.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        F.when(json_type == "number", value.cast("double")).alias("number_value"),
    )


def _children(value: Column) -> Column:
    """Return object fields or array elements as (`key`, `value`) structs; empty for a scalar."""

    def to_indexed_entry(element: Column, index: Column) -> Column:
        return F.struct(index.cast("string").alias("key"), element.alias("value"))

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(
        fields,
        F.transform(value.try_cast("array<variant>"), to_indexed_entry),
        F.array(),
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair]
    )
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(type_map[type_name], F.lit("number"))


def _escape_json_pointer(token: Column) -> Column:
    return F.replace(F.replace(token, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
