"""Jobs that integrate the source data into the training table, a model or the pack master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pharmaloom.catalogue import cohorts, graph, prices
from pharmaloom.catalogue.compositions import get_active_substances, ingredients
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.catalogue.training import parse_pack_labels, training_rows
from pharmaloom.ml.evaluation import holdout_metrics, label_drift
from pharmaloom.ml.trees import load_or_fit_tree, predict
from pharmaloom.operators.frames import run_concurrently, union_all
from pharmaloom.operators.joins import join_lookup_tables
from pharmaloom.operators.sets import collect_sets_as_strings
from pharmaloom.sources.ntriples import parse_ntriples
from pharmaloom.sources.rdfxml import parse_rdfxml
from pharmaloom.sources.rejects import (
    select_with_reject_columns,
    new_run_log_path,
    quarantine,
)
from pharmaloom.storage.files import publish, read_report, require_path_absent
from pharmaloom.storage.scratch import materialize, materialize_if_needed
from pharmaloom.storage.tables import write_table_atomically, write_table_with_metrics

_SHEET_TERMS = ("subj", "pred", "obj", "lang")


def training_table(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Integrate price files, compositions, products and the class map into ``training_table``.

    Malformed price lines are quarantined under ``rejects``. The table is written atomically and
    never overwritten: if it exists, the job raises ``FileExistsError`` before writing anything.
    """
    folder = resolve_output_dir(spark, out_dir)
    path = f"{folder}/training_table"
    require_path_absent(spark, path)

    def load_packs_on_sale() -> DataFrame:
        lines = prices.validate_price_lines(load(spark, data, "price_lines"))
        is_relevant = col("reason").isNotNull() | (
            prices.is_clean() & prices.is_on_sale()
        )
        materialized = materialize(
            select_with_reject_columns(lines.filter(is_relevant), *prices.PACK_FIELDS)
        )
        return prices.filter_packs_on_sale(
            quarantine(materialized, new_run_log_path(f"{folder}/rejects"))
        )

    join_inputs = run_concurrently(
        spark,
        load_packs_on_sale,
        lambda: _load_labels(spark, data),
        lambda: materialize_if_needed(_load_ingredients(spark, data)),
    )
    return write_table_atomically(training_rows(*join_inputs), path)


def catalogue_to_model(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build the training table from the raw inputs, fit a decision tree and evaluate its accuracy.

    The stages are ``prices`` (every line, decoded and cleaned, with its outcome), ``rejects``,
    ``ingredients``, ``training_table``, ``model`` and ``summary``. Each stage's directory is
    published atomically, so rerunning an interrupted job resumes at the first missing stage.
    Returns the single-row summary.
    """
    folder = resolve_output_dir(spark, out_dir)

    def write_prices(path: str) -> None:
        lines = prices.validate_price_lines(load(spark, data, "price_lines"))
        write_table_with_metrics(lines, path, *prices.outcome_counts())

    def write_rejects(path: str) -> None:
        quarantine(spark.read.parquet(f"{folder}/prices"), path)

    def write_ingredients(path: str) -> None:
        write_table_with_metrics(_load_ingredients(spark, data), path)

    def write_training_table(path: str) -> None:
        clean_lines = spark.read.parquet(f"{folder}/prices").filter(prices.is_clean())
        packs = prices.filter_packs_on_sale(clean_lines)
        substances = spark.read.parquet(f"{folder}/ingredients")
        write_table_with_metrics(
            training_rows(packs, _load_labels(spark, data), substances), path
        )

    def write_summary(path: str) -> None:
        _fit_and_evaluate(spark, folder).write.parquet(path)

    publish(spark, f"{folder}/prices", write_prices)
    publish(spark, f"{folder}/rejects", write_rejects)
    publish(spark, f"{folder}/ingredients", write_ingredients)
    publish(spark, f"{folder}/training_table", write_training_table)
    return spark.read.parquet(publish(spark, f"{folder}/summary", write_summary))


def pack_master_table(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write one row per pack to ``pack_master_table``, combining attributes from every source.

    Each pack's current declaration across all deliveries is enriched with its product's name and
    active substances, its classes, and the name, holder, market class and unit code from all three
    graph sources. Missing attributes are null, so no pack is dropped or duplicated. Malformed lines
    and documents are quarantined under ``rejects``, by source. Raises ``FileExistsError`` if the
    table already exists.
    """
    folder = resolve_output_dir(spark, out_dir)
    path = f"{folder}/pack_master_table"
    require_path_absent(spark, path)

    def materialize_and_log_rejects(
        source: str, parsed: DataFrame, *columns: str
    ) -> DataFrame:
        materialized = materialize(select_with_reject_columns(parsed, *columns))
        quarantine(materialized, new_run_log_path(f"{folder}/rejects/{source}"))
        return materialized

    lines = prices.parse_price_lines(load(spark, data, "price_lines"))
    lines = materialize_and_log_rejects(
        "price_lines", lines, *prices.CODES, *prices.AMOUNTS, *prices.STATUS_FIELDS
    )
    valid_declarations = prices.get_valid_declarations(
        load(spark, data, "presentations"), lines
    )
    packs = materialize(
        prices.get_current_declarations(valid_declarations).select(
            *prices.CURRENT_FIELDS
        )
    )

    is_pack_property = col("pred").isin(
        [prop.predicate for prop in graph.PACK_PROPERTIES]
    )
    statements = [load(spark, data, "triples")]
    for source, parse in (("nt_lines", parse_ntriples), ("rdfxml_docs", parse_rdfxml)):
        filtered = parse(load(spark, data, source)).filter(
            is_pack_property | col("reason").isNotNull()
        )
        statements.append(materialize_and_log_rejects(source, filtered, *_SHEET_TERMS))
    pack_attributes = graph.build_pack_attributes(union_all(statements)).drop("n_units")

    product_names = (
        load(spark, data, "products")
        .groupBy("cis")
        .agg(F.min("product").alias("product"))
    )
    substances = get_active_substances(load(spark, data, "compositions"))
    substance_sets = collect_sets_as_strings(
        substances, "cis", "substance_code", "substances"
    )
    labels = parse_pack_labels(load(spark, data, "class_lines"))
    lookup_tables = {
        "cis": product_names.join(substance_sets, "cis", "full"),
        "cip7": collect_sets_as_strings(labels, "cip7", "class_id", "class_ids"),
        "cip13": pack_attributes,
    }
    lookup_columns = (
        name for table in lookup_tables.values() for name in table.columns[1:]
    )
    return write_table_atomically(
        join_lookup_tables(packs, lookup_tables).select(
            *packs.columns, *lookup_columns
        ),
        path,
    )


def model_drift_check(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    cohort: cohorts.Cohort = cohorts.WORKING_COHORT,
) -> DataFrame:
    """Measure label drift per substance between the baseline labels and the current source data.

    ``drift`` is the total variation distance: the fraction of rows that would have to change class
    for the two distributions to match. Current rows are scored with the tree in ``model``, which is
    first fitted on the cohort's baseline rows if it doesn't exist. ``new_correct`` counts the
    correct predictions and is null for substances that the model has not seen.
    """
    baseline = load(spark, data, "labelled_packs")
    model = cohorts.load_or_fit_cohort_model(
        baseline, cohort, f"{resolve_output_dir(spark, out_dir)}/model"
    )
    clean_lines = prices.validate_price_lines(load(spark, data, "price_lines")).filter(
        prices.is_clean()
    )
    packs = materialize(prices.filter_packs_on_sale(clean_lines).select("cip7", "cis"))
    substances = materialize_if_needed(
        _load_ingredients(spark, data).select("cis", "substance_code")
    )
    current = training_rows(packs, _load_labels(spark, data), substances)
    pairs = label_drift(
        cohorts.filter_with_substance(baseline),
        cohorts.filter_with_substance(current),
        *cohorts.PAIR_COLUMNS,
    )
    is_correct = (col("class_id") == col("predicted_class")).cast("long")
    return (
        predict(model, pairs, known_only=True)
        .groupBy(*pairs.drop("class_id", "n_old", "n_new").columns, "predicted_class")
        .agg(F.sum(is_correct * col("n_new")).alias("new_correct"))
    )


def _load_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    return materialize(parse_pack_labels(load(spark, data, "class_lines")))


def _load_ingredients(spark: SparkSession, data: DataLocation) -> DataFrame:
    return ingredients(load(spark, data, "compositions"), load(spark, data, "products"))


def _fit_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    table = spark.read.parquet(f"{folder}/training_table")
    examples = cohorts.count_pairs_by_split(
        table.filter(cohorts.WORKING_COHORT.has_row())
    )
    train_examples = cohorts.filter_train_split(examples)
    train_description = cohorts.WORKING_COHORT.described("train")
    model = load_or_fit_tree(
        train_examples, cohorts.SUBSTANCE_TREE, f"{folder}/model", train_description
    )
    price_report = read_report(spark, f"{folder}/prices")
    counts = {
        "n_lines": price_report["n_lines"],
        "clean_rows": price_report["n_clean"],
        "eligible_rows": read_report(spark, f"{folder}/ingredients")["n_rows"],
        "table_rows": read_report(spark, f"{folder}/training_table")["n_rows"],
    }
    return (
        predict(model, examples)
        .agg(*holdout_metrics("class_id"))
        .select(
            *(lit(count).cast("long").alias(name) for name, count in counts.items()),
            col("n_rows").alias("cohort_rows"),
            "train_rows",
            "test_rows",
            "train_accuracy",
            "test_accuracy",
        )
    )
