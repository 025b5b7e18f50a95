"""Ordered data quality rules.

The same list of rules drives the filter, the audit and the funnel, which keeps them consistent.
Each takes a single pass over the data, regardless of the number of rules.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from pharmaloom.functions.columns import (
    all_of,
    explode_structs,
    first_match,
    holds,
    record,
    total,
)
from pharmaloom.functions.text import any_contains


class Rule(NamedTuple):
    """A data quality rule. A row passes if ``keep`` is true, and fails if it is false or null."""

    step: str
    keep: Column
    failure: str


def require_not_null(column: str) -> Rule:
    return Rule(column, col(column).isNotNull(), f"null_{column}")


def require_equal(step: str, column: str, value: object) -> Rule:
    return Rule(step, col(column) == value, f"not_{step}")


def exclude_keywords(
    columns: Sequence[str], keywords: Iterable[str], keep_null: bool = False
) -> list[Rule]:
    """Build one rule per keyword that rejects rows containing it in any of ``columns``.

    Matching is case-sensitive. Nulls can't be checked, so they fail unless ``keep_null`` is set.
    """
    text_cols = [
        coalesce(name, lit("")) if keep_null else col(name) for name in columns
    ]
    return [
        Rule(keyword, ~any_contains(text_cols, keyword), f"has_{keyword}")
        for keyword in keywords
    ]


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return a filter condition that is true for rows that pass every rule."""
    return all_of(rule.keep for rule in rules)


def first_failure_reason(rules: Iterable[Rule]) -> Column:
    """Return the ``failure`` label of the first rule a row fails, or null if it passes all."""
    return first_match((~holds(rule.keep), rule.failure) for rule in rules)


def count_rules_passed(rules: Sequence[Rule]) -> Column:
    """Count the rules a row passes before its first failure."""
    return first_match(
        ((~holds(rule.keep), i) for i, rule in enumerate(rules)), len(rules)
    )


def audit_rejected_rows(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` of each rejected row, with its first failure reason as ``rule_name``."""
    evaluated = df.select(first_failure_reason(rules).alias("rule_name"), *keys)
    return evaluated.filter(col("rule_name").isNotNull())


def compute_row_funnel(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``rows_left`` and ``rows_removed`` at each step; step 0 is the input."""
    pass_counts = df.groupBy(count_rules_passed(rules).alias("passed")).count()
    return pass_counts.select(
        explode_structs(
            record(
                step_no=step_no,
                step_name=name,
                rows_left=total("count", col("passed") >= step_no),
                rows_removed=total("count", col("passed") == step_no - 1),
            )
            for step_no, name in _enumerate_steps(rules)
        )
    )


def compute_key_funnel(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """Count ``rows_left`` and distinct non-null ``keys_left`` at each step; step 0 is the input."""
    steps = _enumerate_steps(rules)
    per_key = (
        df.select(key, count_rules_passed(rules).alias("passed"))
        .groupBy(key)
        .agg(*(count_if(col("passed") >= i).alias(f"left_{i}") for i, _ in steps))
    )
    return per_key.select(
        explode_structs(
            record(
                step_no=step_no,
                step_name=name,
                rows_left=total(f"left_{step_no}"),
                keys_left=count_if(col(key).isNotNull() & (col(f"left_{step_no}") > 0)),
            )
            for step_no, name in steps
        )
    )


def _enumerate_steps(rules: Sequence[Rule]) -> list[tuple[int, str]]:
    return list(enumerate(["input", *(rule.step for rule in rules)]))


def find_dropped_keys(
    df: DataFrame, rules: Sequence[Rule], keys_by_step: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the keys present before a step but absent after it, using null-safe equality.

    ``keys_by_step`` lists each step's key columns; other key columns are null in that step's
    output. A key is dropped at the step where its last remaining row fails, so steps with the same
    key columns share one aggregation.
    """
    key_cols = [
        name for name in df.columns if any(name in key for key in keys_by_step.values())
    ]
    grouping_sets = list(
        dict.fromkeys(frozenset(keys_by_step[rule.step]) for rule in rules)
    )
    projections = explode_structs(
        record(
            shape=index,
            **{name: when(lit(name in grouping_set), col(name)) for name in key_cols},
        )
        for index, grouping_set in enumerate(grouping_sets)
    )
    max_passed = (
        df.select(*key_cols, count_rules_passed(rules).alias("passed"))
        .select("passed", projections)
        .groupBy("shape", *key_cols)
        .agg(F.max("passed").alias("passed"))
    )
    rule_name = first_match(
        (
            (col("passed") == index)
            & (col("shape") == grouping_sets.index(frozenset(keys_by_step[rule.step]))),
            rule.failure,
        )
        for index, rule in enumerate(rules)
    )
    return max_passed.select(rule_name.alias("rule_name"), *key_cols).na.drop(
        subset=["rule_name"]
    )
