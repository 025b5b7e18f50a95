"""Classify whether a product is injected or infused, based on its dosage form descriptions.

``INJECTION_KEYWORDS`` are matched as plain substrings. That gives false negatives for capitalized
words (``Injectable retard``) and unlisted routes (``voie intraveineuse``), and false positives for
similar words (``pansement perforé``) and oral vaccines. This module matches whole words instead
and ranks them by how strongly they indicate the route of administration.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from pharmaloom.catalogue.compositions import FORM_TEXT_COLUMNS, INJECTION_KEYWORDS
from pharmaloom.functions.columns import any_of, first_match, holds, record
from pharmaloom.functions.text import any_contains, fold_words
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize


class RoutePattern(NamedTuple):
    evidence: str
    is_injected: bool
    words: str


# French pharmaceutical terms, normalized to lowercase without accents. Patterns are in priority
# order and the first match wins, so a syrup dosed with a syringe is not classified as injected.
ROUTE_PATTERNS = (
    RoutePattern(
        "stated_route", False, r"non injectables?|(?:pas|jamais) (?:etre )?inject\w*"
    ),
    RoutePattern(
        "stated_route",
        True,
        r"(?:auto)?inject\w*|inj|perfus\w*|perf|infusions? continues?|parenteral\w*|i ?v|i ?m"
        r"|s ?c|sous ?cutane\w*|(?:peri|epi)dural\w*|intra ?(?:vein|muscul|derm|arteri|thec"
        r"|rachid|vitre|articul|cavern|periton|osseu|camerul|lesion)\w*",
    ),
    RoutePattern(
        "stated_route",
        False,
        r"buvables?|oral\w*|oraux|sublingual\w*|buccal\w*|gingival\w*|(?:intra)?nasal\w*|inhal\w*"
        r"|nebulis\w*|auriculaires?|ophtalmiques?|oculaires?|œil|oeil|yeux|rectal\w*|vaginal\w*"
        r"|cutane\w*|transdermiques?|topiques?|enteral\w*|gastriques?|irrigations?|lavages?"
        r"|rincages?|instill\w*|(?:intra)?vesical\w*|pulveris\w*",
    ),
    RoutePattern(
        "dosage_form",
        False,
        r"(?:comprime|gelule|capsule|pastille|granule|gomme|sachet|sirop|goutte|tisane|collyre"
        r"|creme|gel|pommade|pate|lotion|mousse|shampooing|vernis|pansement|compresse|emplatre"
        r"|timbre|patch|suppositoire|ovule|lavement)s?|gaz|a delayer|bain de bouche",
    ),
    # Bags and cartridges are omitted as ambiguous: they also hold enteral feeds, rinses and gases.
    RoutePattern("device", True, r"(?:seringue|stylo|implant|vaccin)s?"),
)


def classify_routes(compositions: DataFrame) -> DataFrame:
    """Return one row per product, with ``is_injected`` true if any of its forms is injected.

    ``evidence`` and ``cue`` explain the result. An incomplete description that matches no pattern
    falls back to the product's other rows with the same text, then to a majority vote of products
    with that text. ``keyword_verdict`` compares substring keyword matching against this result:
    ``agreed``, ``missed`` (false negative) or ``wrongly_caught`` (false positive).
    """
    descriptions = compositions.filter(col("cis").isNotNull()).select(
        "cis", struct(*FORM_TEXT_COLUMNS).alias("description")
    )
    classified = _classify_descriptions(descriptions.select("description").distinct())
    product_texts = materialize(
        lookup(descriptions, classified, "description")
        .select("cis", "finding", "has_keyword", explode("texts").alias("text"))
        .groupBy("cis", "text")
        .agg(
            F.max("finding").alias("finding"),
            bool_or("has_keyword").alias("has_keyword"),
        )
    )
    text_stats = (
        product_texts.filter(col("text.words") != "")
        .groupBy("text")
        .agg(avg(col("finding.is_injected").cast("int")).alias("injected_share"))
    )
    injected_share = col("injected_share")
    majority_vote = _route_match_struct(
        injected_share > 0.5, -1, "similar_products", col("text.words")
    )
    unknown = _route_match_struct(False, -2, "unknown", None)
    route_match = coalesce(
        "finding", when(injected_share.isNotNull(), majority_vote), unknown
    )
    products = (
        lookup(product_texts, text_stats, "text")
        .groupBy("cis")
        .agg(
            F.max(route_match).alias("finding"),
            bool_or("has_keyword").alias("has_keyword"),
        )
    )
    is_injected = col("finding.is_injected")
    has_keyword = col("has_keyword")
    verdict = first_match(
        [(is_injected == has_keyword, "agreed"), (is_injected, "missed")],
        "wrongly_caught",
    )
    return products.select(
        "cis",
        is_injected,
        "finding.evidence",
        "finding.cue",
        verdict.alias("keyword_verdict"),
    )


def _classify_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return each description's normalized ``texts``, nullable ``finding`` and ``has_keyword``."""
    raw_texts = [col("description")[name] for name in FORM_TEXT_COLUMNS]
    normalized_texts = (coalesce(fold_words(text), lit("")) for text in raw_texts)
    normalized = with_columns_evaluated_once(
        descriptions, **dict(zip(FORM_TEXT_COLUMNS, normalized_texts))
    )
    combined_text = concat_ws(" ; ", *FORM_TEXT_COLUMNS)
    cases = []
    for index, pattern in enumerate(ROUTE_PATTERNS):
        term = regexp_extract(combined_text, rf"(?<!\S)(?:{pattern.words})(?!\S)", 0)
        cases.append(
            (
                term != "",
                _route_match_struct(
                    pattern.is_injected,
                    len(ROUTE_PATTERNS) - index,
                    pattern.evidence,
                    term,
                ),
            )
        )
    is_complete = least(*(length(name) for name in FORM_TEXT_COLUMNS)) > 0
    cases.append((is_complete, _route_match_struct(False, 0, "no_cue", None)))
    has_keyword = any_of(
        any_contains(raw_texts, keyword) for keyword in INJECTION_KEYWORDS
    )
    return normalized.select(
        "description",
        array(
            *(record(field=name, words=col(name)) for name in FORM_TEXT_COLUMNS)
        ).alias("texts"),
        first_match(cases).alias("finding"),
        holds(has_keyword).alias("has_keyword"),
    )


def _route_match_struct(
    is_injected: object, priority: int, evidence: str, term: object
) -> Column:
    """Build a match struct ordered so that ``max`` prefers injection, then the highest priority."""
    return record(
        is_injected=is_injected,
        strength=priority,
        evidence=evidence,
        cue=lit(term).cast("string"),
    )
