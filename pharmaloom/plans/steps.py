"""Individual steps of the larger jobs, each applied to a full source.

Use them to find which step drops or changes a row, or to test a rule on a new delivery before it
goes into the integration pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from pharmaloom.catalogue import cohorts, prices
from pharmaloom.catalogue.compositions import eligible, keyword_rules
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.catalogue.training import parse_pack_labels
from pharmaloom.functions import amounts, codes, text, vectors
from pharmaloom.ml import trees
from pharmaloom.ml.tree_nodes import describe_tree
from pharmaloom.operators.joins import skew_join
from pharmaloom.operators.rules import passes_all_rules
from pharmaloom.sources.jsonlines import parse_json_objects
from pharmaloom.sources.rejects import accepted
from pharmaloom.storage.files import require_path_absent
from pharmaloom.storage.scratch import checkpoint, materialize_if_needed
from pharmaloom.storage.tables import write_table_atomically


def _load_declarations(spark: SparkSession, data: DataLocation) -> DataFrame:
    return load(spark, data, "presentations").select(*prices.FIELDS)


def _load_parsed_amounts(
    spark: SparkSession, data: DataLocation, missing: int | None = None
) -> DataFrame:
    df = load(spark, data, "presentations").select(*prices.CODES, *prices.AMOUNTS)
    return prices.parse_amounts(df, missing)


def _load_packs(spark: SparkSession, data: DataLocation) -> DataFrame:
    packs_df = prices.filter_packs_on_sale(
        prices.get_valid_presentations(_load_declarations(spark, data))
    )
    return packs_df.select("cis", "cip7", "final_price")


def scan_drop_malformed(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the price files as typed rows, dropping the lines that don't match the schema."""
    parsed_df = prices.parse_price_lines(load(spark, data, "price_lines"))
    return accepted(parsed_df).select(*prices.FIELDS)


def scan_parquet(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the compositions as they are stored."""
    return load(spark, data, "compositions")


def sink_parquet(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned declarations to a new ``declarations`` directory and read them back."""
    clean_df = prices.get_valid_presentations(_load_declarations(spark, data))
    return write_table_atomically(
        clean_df, f"{resolve_output_dir(spark, out_dir)}/declarations"
    )


def project_alias(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select the substance model's ``label`` and ``feature`` columns from the labelled rows."""
    return load(spark, data, "labelled_packs").select(
        col("class_id").alias("label"), col("substance_code").alias("feature")
    )


def rename_positional(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the product list, naming its two columns by position."""
    return load(spark, data, "products")


def rename_column(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the class map's JSON fields as strings, renamed to match the other sources."""
    column_mapping = {"cip": "cip7", "idclass": "class_id", "libclass": "class_name"}
    parsed_df = parse_json_objects(
        load(spark, data, "class_lines").select("line_text"), list(column_mapping)
    )
    return parsed_df.drop("line_text").withColumnsRenamed(column_mapping)


def drop_columns(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Clean the declarations and drop every amount column except the final price."""
    return prices.get_valid_presentations(_load_declarations(spark, data)).drop(
        "base_price", "tax"
    )


def derive_column(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse the date and repair the amounts of every declaration without dropping any rows."""
    parsed_df = _load_declarations(spark, data).withColumn(
        "declared_on", codes.parse_date("declared_on")
    )
    return prices.repair_amounts(parsed_df)


def filter_equals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Keep the declarations whose statuses exactly match those of a pack on sale."""
    return _load_declarations(spark, data).filter(passes_all_rules(prices.sale_rules()))


def filter_not_null(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Keep the declarations that have all three codes."""
    return _load_declarations(spark, data).filter(passes_all_rules(prices.code_rules()))


def drop_incomplete(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop the declarations with a null in any column, including the optional note."""
    return _load_declarations(spark, data).filter(prices.is_complete())


def filter_non_negative(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop the declarations with a negative amount; missing and unparseable amounts pass."""
    return _load_declarations(spark, data).filter(
        passes_all_rules(prices.amount_rules())
    )


def filter_exclude_keywords(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Keep the compositions whose form fields are non-null and contain no injection keywords."""
    return load(spark, data, "compositions").filter(passes_all_rules(keyword_rules()))


def filter_cohort(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Keep the labelled rows of the working cohort."""
    return load(spark, data, "labelled_packs").filter(cohorts.WORKING_COHORT.has_row())


def join_lookup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join the product name onto the compositions, dropping rows with no matching product."""
    return skew_join(
        [load(spark, data, "compositions"), load(spark, data, "products")], "cis"
    )


def join_many_to_many(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each pack on sale to every eligible composition of its product."""
    substances_df = eligible(load(spark, data, "compositions")).select(
        "cis", "form", "substance_code"
    )
    return skew_join(
        [materialize_if_needed(_load_packs(spark, data)), substances_df], "cis"
    )


def join_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each pack on sale to every matching line in the class map."""
    labels_df = parse_pack_labels(load(spark, data, "class_lines"))
    return skew_join(
        [
            materialize_if_needed(labels_df),
            materialize_if_needed(_load_packs(spark, data)),
        ],
        "cip7",
    )


def extract_id(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each distinct graph subject with the id used as its join key."""
    subjects_df = load(spark, data, "triples").select("subj").distinct()
    return subjects_df.withColumn("subject_id", codes.extract_id("subj"))


def cast_lenient(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cast the class map's pack codes and class ids to integers and doubles, or null if invalid."""
    columns = ("cip7", "class_id")
    return rename_column(spark, data).select(
        *(amounts.parse_double(name).alias(f"{name}_as_double") for name in columns),
        *(codes.parse_integer(name).alias(name) for name in columns),
    )


def parse_date(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each distinct date string with its row count and parsed date (null if invalid)."""
    date_counts_df = (
        _load_declarations(spark, data)
        .groupBy("declared_on")
        .agg(count("*").alias("n_rows"))
    )
    return date_counts_df.withColumn("day", codes.parse_date("declared_on"))


def parse_decimal_comma(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each declaration's amounts; missing and unparseable values become null."""
    return _load_parsed_amounts(spark, data)


def parse_decimal_default(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each declaration's amounts; missing values become 0 and unparseable ones null."""
    return _load_parsed_amounts(spark, data, missing=0)


def null_if_negative(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each declaration's amounts and replace negative values with null."""
    non_negative_amounts = {
        name: amounts.null_if_negative(name) for name in prices.AMOUNTS
    }
    return _load_parsed_amounts(spark, data).withColumns(non_negative_amounts)


def total_if_present(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the stated amounts with the strict-cleaning ``total``: base price plus tax."""
    return _load_parsed_amounts(spark, data).withColumn(
        "total", amounts.total_if_present("base_price", "tax")
    )


def total_if_positive(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the stated amounts with the tolerant-cleaning ``total``, from positive components."""
    return _load_parsed_amounts(spark, data).withColumn(
        "total", amounts.total_if_positive("base_price", "tax")
    )


def strip_percent(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each declaration's refund rate with percent signs removed."""
    rate = text.strip_percent("refund_rate").alias("refund_rate")
    return _load_declarations(spark, data).select(*prices.CODES, rate)


def assemble_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each cohort row's non-zero feature vector entries: three categoricals, then price."""
    cohort_df = filter_cohort(spark, data)
    examples_df = checkpoint(trees.count_examples(cohort_df, cohorts.PACK_TREE))
    features_df = trees.fit_encoding(examples_df, cohorts.PACK_TREE).transform(
        cohort_df
    )
    return features_df.select(
        "cip7", *cohorts.PAIR_COLUMNS, inline(vectors.entries("features"))
    )


def tree_fit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit a decision tree on the working cohort's training split and list its nodes."""
    train_df = cohorts.filter_train_split(
        cohorts.count_pairs_by_split(filter_cohort(spark, data))
    )
    return describe_tree(spark, trees.fit_tree(train_df, cohorts.SUBSTANCE_TREE))


def fit_classifier(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the working cohort's ``model`` for the scoring jobs, and return its predictions.

    An existing model is neither reused nor overwritten: the job raises ``FileExistsError``.
    """
    cohort_df = filter_cohort(spark, data)
    path = f"{resolve_output_dir(spark, out_dir)}/model"
    require_path_absent(spark, path)
    model = cohorts.load_or_fit_cohort_model(cohort_df, cohorts.WORKING_COHORT, path)
    return trees.predict(
        model, cohort_df.groupBy("substance_code").agg(count("*").alias("n_rows"))
    )


def predict(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score all labelled rows with the working cohort's tree; unseen substances predict null."""
    pair_counts_df = cohorts.count_pairs(filter_cohort(spark, data))
    labelled_df = load(spark, data, "labelled_packs").select(*cohorts.EXAMPLE_COLUMNS)
    return trees.predict(
        trees.fit_tree(pair_counts_df, cohorts.SUBSTANCE_TREE),
        labelled_df,
        known_only=True,
    )
