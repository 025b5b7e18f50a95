"""Parse the pack-to-class mapping and join the sources into a training dataset."""

from pyspark.sql import DataFrame

from pharmaloom.functions.codes import parse_integer
from pharmaloom.operators.joins import skew_join
from pharmaloom.sources.jsonlines import parse_json_objects
from pharmaloom.storage.scratch import materialize


def parse_pack_labels(class_lines: DataFrame) -> DataFrame:
    """Extract ``cip7`` and ``class_id`` from JSON lines where both are integers, quoted or not."""
    parsed = parse_json_objects(class_lines.select("line_text"), ["cip", "idclass"])
    return parsed.select(
        parse_integer("cip").alias("cip7"), parse_integer("idclass").alias("class_id")
    ).na.drop()


def training_rows(
    packs: DataFrame, labels: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Join packs to their labels and their product's ingredients, one row per combination.

    Labels are joined first because they cause little fan-out compared with ingredients, so the
    expanded rows are never shuffled. The labelled packs are materialized so that the first join
    runs only once, however often the second reads them. Each of the three inputs may be scanned
    multiple times.
    """
    labelled = materialize(skew_join([labels, packs], "cip7"))
    joined = skew_join([labelled, ingredients], "cis")
    return joined.select(
        *labelled.columns, *(name for name in ingredients.columns if name != "cis")
    )
