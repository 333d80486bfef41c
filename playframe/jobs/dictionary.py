"""Build and publish the charting table's data dictionary."""

from pyspark.sql import DataFrame

from playframe.errors import DataQualityError
from playframe.functions.sql import recode
from playframe.functions.text import remove_line_feeds
from playframe.operators.columns import map_text_columns, with_columns
from playframe.operators.groups import first_per_group
from playframe.operators.joins import lookup_join, patch_nulls
from playframe.quality.profiles import describe_columns
from playframe.schemas import CHARTING_FIELDS
from playframe.sources.csv_files import write_ordered_csv
from playframe.sources.published import replacing


def build_dictionary(
    charting_df: DataFrame, field_docs_df: DataFrame, patches_df: DataFrame
) -> DataFrame:
    """Return one row per column of ``charting_df``, with its type category, source field and description.

    Descriptions come from the first row for each source field in the manually maintained ``field_docs_df``, and
    ``patches_df`` fills in nulls. Duplicate patches and patches for unknown fields raise ``DataQualityError``.
    """
    if (
        duplicate := patches_df.groupBy("field_name")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DataQualityError(f"more than one patch for {duplicate.field_name}")

    source_names = {field.name: field.source for field in CHARTING_FIELDS}
    fields_df = with_columns(
        describe_columns(charting_df),
        source_field_name=recode("field_name", source_names, "field_name"),
    )
    deduped_docs_df = first_per_group(
        map_text_columns(field_docs_df, remove_line_feeds),
        ["source_name"],
        ["sheet_row"],
    )
    descriptions_df = deduped_docs_df.selectExpr(
        "source_name AS source_field_name", "source_description AS description"
    )
    joined_df = lookup_join(fields_df, descriptions_df, ["source_field_name"])
    patched_df = patch_nulls(
        joined_df, patches_df, ["field_name"], "description", strict=True
    )
    return patched_df.select(
        "field_name", "field_type", "source_field_name", "field_order", "description"
    )


def publish_dictionary(
    charting_df: DataFrame, field_docs_df: DataFrame, patches_df: DataFrame, path: str
) -> DataFrame:
    """Overwrite ``path`` with the data dictionary as a single CSV file in field order, and return the dictionary."""
    dictionary_df = build_dictionary(charting_df, field_docs_df, patches_df)
    with replacing(charting_df.sparkSession, path) as staging_path:
        write_ordered_csv(dictionary_df, staging_path, "field_order", single_file=True)
    return dictionary_df
