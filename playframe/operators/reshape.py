"""Reshape wide tables with repeating ``<attribute>_<slot>`` columns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from playframe.errors import SchemaError
from playframe.functions.sql import quoted
from playframe.operators.columns import named

_ATTRIBUTE_AND_SLOT = re.compile(r"([^_]+)_([0-9]+)")


@dataclass(frozen=True)
class SlotLayout:
    """Mapping from (attribute, slot) pairs to schema fields. Attribute names are lowercase."""

    cells: Mapping[tuple[str, int], StructField]

    @classmethod
    def discover(
        cls, schema: StructType, prefixes: Sequence[str], ignored: str = ""
    ) -> "SlotLayout":
        """Infer the layout from the columns whose lowercased names start with one of ``prefixes``.

        Matches of the regex ``ignored`` are stripped from each name. Raises ``SchemaError`` unless the
        remainder parses as a unique pair of attribute and slot number.
        """
        fields = {}
        for field in schema:
            name = field.name.lower()
            if not name.startswith(tuple(prefixes)):
                continue
            match = _ATTRIBUTE_AND_SLOT.fullmatch(re.sub(ignored, "", name))
            if not match:
                raise SchemaError(
                    f"slot column {field.name!r} is not one attribute and one slot number"
                )
            key = match[1], int(match[2])
            if key in fields:
                raise SchemaError(
                    f"{fields[key].name!r} and {field.name!r} name the same slot attribute"
                )
            fields[key] = field
        if not fields:
            raise SchemaError(
                f"no slot columns: no name starts with {', '.join(prefixes)}"
            )
        return cls(fields)

    @property
    def slots(self) -> list[int]:
        return sorted({slot for _, slot in self.cells})

    @property
    def attributes(self) -> list[str]:
        return list(dict.fromkeys(attribute for attribute, _ in self.cells))

    def cell(self, attribute: str, slot: int, dtype: DataType) -> str:
        """Build SQL that casts a slot attribute to ``dtype``, or null if absent. As a string, 12.0 becomes ``12``."""
        field = self.cells.get((attribute, slot))
        if field is None:
            return f"CAST(NULL AS {dtype.simpleString()})"
        column = quoted(field.name)
        if field.dataType == dtype:
            return column
        if isinstance(field.dataType, FractionalType) and isinstance(dtype, StringType):
            as_bigint = f"try_cast({column} AS bigint)"
            return f"if({column} = {as_bigint}, string({as_bigint}), string({column}))"
        return f"try_cast({column} AS {dtype.simpleString()})"

    def column(self, attribute: str, dtype: DataType) -> list[str]:
        """Return the SQL expressions for one attribute across all slots, in slot order."""
        return [self.cell(attribute, slot, dtype) for slot in self.slots]

    def to_rows(
        self, wide_df: DataFrame, keep: Sequence[str], **columns: tuple[str, DataType]
    ) -> DataFrame:
        """Unpivot to one row per input row and ``slot``, without a shuffle. Each column is ``(attribute, type)``."""
        exprs_by_slot = {
            str(slot): {"slot": str(slot)}
            | {
                name: self.cell(attr, slot, dtype)
                for name, (attr, dtype) in columns.items()
            }
            for slot in self.slots
        }
        return unpivot_columns(wide_df, keep, "_slot_name", exprs_by_slot).drop(
            "_slot_name"
        )


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    label_column: str,
    exprs_by_label: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``exprs_by_label``, storing the entry's key in ``label_column``.

    Every entry must map the same output column names to SQL expressions. Nulls are preserved.
    """
    structs = {
        label: f"struct({', '.join(f'{expression} AS {name}' for name, expression in expressions.items())})"
        for label, expressions in exprs_by_label.items()
    }
    return df.unpivot(list(keep), named(**structs), label_column, "_cells").select(
        *keep, label_column, "_cells.*"
    )
