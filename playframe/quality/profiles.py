"""What the columns, slots and JSON fields of the feeds hold.

Each profile first counts equal values and takes all its measures from those counts, so exact distinct
counts for every column cost one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from playframe.functions.json_text import infer_field_types
from playframe.functions.sql import let, is_in, quoted
from playframe.operators.columns import literal_table, named
from playframe.operators.reshape import unpivot_columns
from playframe.plans.feed import IS_HTTP_SUCCESS
from playframe.plans.players import slot_layout
from playframe.schemas import CHARTING_RAW, SCHEDULE_RAW, TEXT

# The type classes that the published dictionary uses.
_TYPE_CLASSES = {
    NumericType: "numeric",
    StringType: "character",
    BooleanType: "logical",
    TimestampType: "POSIXct",
}


def describe_columns(rows: DataFrame) -> DataFrame:
    """The name, type class and place of each column. No row is read."""
    columns = [
        (field.name, _type_class(field.dataType), place)
        for place, field in enumerate(rows.schema, 1)
    ]
    types = {"field_name": "string", "field_type": "string", "field_order": "int"}
    return literal_table(rows.sparkSession, types, columns)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Completeness and distinct values of each column, the range of integers and the rate of flags."""
    cells = ", ".join(_as_number_or_text(field) for field in rows.schema)
    values = rows.selectExpr(f"posexplode(array({cells})) AS (place, cell)")
    counts = (
        values.selectExpr("place + 1 AS field_order", "cell.*")
        .groupBy("field_order", "number", "text")
        .count()
    )
    is_null = "number IS NULL AND text IS NULL"
    measures = counts.groupBy("field_order").agg(
        *named(
            n_rows="sum(count)",
            n_null=f"sum(if({is_null}, count, 0))",
            n_distinct=f"count_if(NOT ({is_null}))",
            n_true="sum(if(number = 1, count, 0))",
            lowest="min(number)",
            highest="max(number)",
        )
    )
    joined = describe_columns(rows).join(measures, "field_order", "left")
    return joined.fillna(0, ["n_rows", "n_null", "n_distinct"]).selectExpr(
        "field_name",
        "field_type",
        "n_rows",
        "n_null",
        "try_divide(n_rows - n_null, n_rows) AS complete_rate",
        "n_distinct",
        "if(field_type = 'numeric', lowest, NULL) AS min_value",
        "if(field_type = 'numeric', highest, NULL) AS max_value",
        "if(field_type = 'logical', try_divide(n_true, n_rows - n_null), NULL) AS true_rate",
    )


def count_slot_cells(
    raw: DataFrame, keep: list[str], attributes: list[str]
) -> DataFrame:
    """Uncleaned slot cells as text: a row stands for ``n_cells`` cells with its slot, attribute and value.

    ``has_id`` tells whether those slots hold a player. Players recur, so whole slots are counted before
    they are taken apart.
    """
    columns = {
        f"_{attribute}": (attribute, TEXT) for attribute in ["gsisid", *attributes]
    }
    slots = slot_layout(raw).to_rows(raw, keep, **columns)
    counts = slots.groupBy(*keep, "slot", *columns).agg(
        *named(n_cells="count(*)", has_id="_gsisid IS NOT NULL")
    )
    cells = {attribute: {"value": f"_{attribute}"} for attribute in attributes}
    return unpivot_columns(
        counts, [*keep, "slot", "n_cells", "has_id"], "attribute", cells
    )


def profile_slots(raw: DataFrame) -> DataFrame:
    """How well each attribute of each slot is filled per season. Orphans are values in a slot without id."""
    column = ["season", "attribute", "slot"]
    cells = count_slot_cells(raw, ["season"], slot_layout(raw).attributes)
    values = cells.groupBy(*column, "value").agg(
        *named(n="sum(n_cells)", n_no_id="sum(if(has_id, 0, n_cells))")
    )
    return values.groupBy(*column).agg(
        *named(
            n_rows="sum(n)",
            n_null="sum(if(value IS NULL, n, 0))",
            n_blank="sum(if(value = '', n, 0))",
            n_distinct="count(value)",
            n_orphan="sum(if(value IS NULL, 0, n_no_id))",
        )
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Which fields the good responses carry, with which JSON types and when, and whether they are expected."""
    # A response is summed up within its row, so copies are dropped from the sums and no body is shuffled.
    fields = f"sort_array(flatten(transform({infer_field_types('body')}, record -> array_distinct(record))))"
    starts = "filter(sequence(0, size(fields)), n -> NOT get(fields, n) <=> get(fields, n - 1))"
    run = "struct(fields[start].name AS field_name, fields[start].json_type, starts[n + 1] - start AS n_records)"
    runs = f"transform(array_remove(starts, size(fields)), (start, n) -> {run})"
    per_response = responses.filter(IS_HTTP_SUCCESS).selectExpr(
        "endpoint",
        "response_id",
        "fetched_at",
        f"inline({let('fields', fields, let('starts', starts, runs))})",
    )
    known = {"schedule": SCHEDULE_RAW.names, "charting": CHARTING_RAW.names}
    return (
        per_response.distinct()
        .groupBy("endpoint", "field_name", "json_type")
        .agg(
            *named(
                n_records="sum(n_records)",
                n_responses="count(*)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
                expected=" OR ".join(
                    f"endpoint = '{endpoint}' AND {is_in('field_name', names)}"
                    for endpoint, names in known.items()
                ),
            )
        )
    )


def _as_number_or_text(field: StructField) -> str:
    """A cell of any type in one common form; integers are much cheaper to count than their text."""
    column = quoted(field.name)
    number = "NULL"
    text = "NULL"
    if isinstance(field.dataType, IntegralType | BooleanType):
        number = column
    elif isinstance(field.dataType, TimestampType):
        number = f"unix_micros({column})"
    else:
        text = column
    return f"struct(bigint({number}) AS number, string({text}) AS text)"


def _type_class(kind: DataType) -> str:
    return next(
        (label for base, label in _TYPE_CLASSES.items() if isinstance(kind, base)),
        kind.simpleString(),
    )
