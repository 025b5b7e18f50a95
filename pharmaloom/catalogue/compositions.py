"""Eligibility rules that determine which composition rows count as ingredients."""

from pyspark.sql import DataFrame

from pharmaloom.operators.joins import skew_join
from pharmaloom.operators.rules import (
    Rule,
    require_equal,
    passes_all_rules,
    exclude_keywords,
)

# Word stems that indicate an injected or infused dosage form.
INJECTION_KEYWORDS = ("inject", "perf", "seringue", "stylo", "vaccin")
FORM_TEXT_COLUMNS = ("form", "dose_ref")
ACTIVE_SUBSTANCE = "SA"


def keyword_rules() -> list[Rule]:
    return exclude_keywords(FORM_TEXT_COLUMNS, INJECTION_KEYWORDS)


def nature_rule() -> Rule:
    return require_equal("nature", "nature", ACTIVE_SUBSTANCE)


def eligibility_rules() -> list[Rule]:
    """Return rules that require an active substance in a form that isn't injected or infused."""
    return [*keyword_rules(), nature_rule()]


def eligible(compositions: DataFrame) -> DataFrame:
    return compositions.filter(passes_all_rules(eligibility_rules()))


def ingredients(compositions: DataFrame, products: DataFrame) -> DataFrame:
    """Join eligible rows to every name of their product on ``cis``, dropping unmatched rows."""
    return skew_join([eligible(compositions), products], "cis")


def get_active_substances(compositions: DataFrame) -> DataFrame:
    """Return ``cis`` and ``substance_code`` for active substances where both are non-null."""
    return (
        compositions.filter(nature_rule().keep)
        .select("cis", "substance_code")
        .na.drop()
    )
