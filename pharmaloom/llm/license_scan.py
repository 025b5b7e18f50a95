"""Licence detection from each file's own text, falling back to its nearest licensed folder.

Headers, notices and licence files are matched to templates by the cosine similarity of sparse
TF-IDF vectors, which tolerates different copyright holders, years, comment markers and line breaks.
Matching takes one pass over the texts without a shuffle, and only its results are materialised.

A licence file applies to its folder and all subfolders. Each distinct folder is joined on its
ancestor paths to the folders that contain a licence file, keeping the deepest match. Files then
look up their folder, which avoids skewing a large repository or folder into a single task.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from pharmaloom.functions.columns import first_match, holds, record
from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import quoted_col, sanitize_text, unpack_struct
from pharmaloom.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize

UNRECOGNISED = "NOASSERTION"

# Matches licence file names such as LICENSE, COPYING.LESSER, LICENSE-MIT and MIT-LICENSE.txt.
LICENSE_FILE_PATTERN = (
    r"(?i)^([a-z0-9]+[-_])?((un)?licen[cs]e|copying|copyright)([-_][a-z0-9-]+(\.[0-9]+)?)?"
    r"(\.(txt|md|rst|lesser|lib|mit|bsd|apache))?$"
)

# Prefilter: only passages containing one of these keywords are compared with the templates.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|(released|distributed) under|CC0"

_LICENSE_KEYWORD = re.compile(LICENSE_KEYWORD_PATTERN)
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)?|[^\W_]+")
_HEADER = re.compile(
    r"(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?:#|//|--|;|%)[^\n]*+))*+", re.S
)
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"\n|(?<=[.!?]) +(?=[A-Z])")


class TemplateIndex:
    """Inverted index of TF-IDF vectors for ``templates``, given as (licence id, text) pairs.

    Terms are word unigrams and bigrams. IDF is computed over licences, so distinguishing terms get
    the highest weight and a file's result doesn't depend on the other files.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] | None = None):
        templates = sorted(templates or standard_templates())
        self.licenses = [license_id for license_id, _ in templates]
        licenses_by_term = defaultdict(set)
        for license_id, text in templates:
            for term in _count_terms(text):
                licenses_by_term[term].add(license_id)
        self._unseen_rarity = 1 + math.log(1 + len(set(self.licenses)))
        self._rarity = {
            term: self._unseen_rarity - math.log(1 + len(ids))
            for term, ids in licenses_by_term.items()
        }
        postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self.vector(text).items():
                postings[term].append((template_id, weight))
        self._postings = {term: np.array(pairs).T for term, pairs in postings.items()}

    def vector(self, text: str) -> dict[str, float]:
        """Return the L2-normalised TF-IDF weight of each term in ``text``."""
        weights = {
            term: (1 + math.log(count)) * self._rarity.get(term, self._unseen_rarity)
            for term, count in _count_terms(text).items()
        }
        norm = math.sqrt(sum(weight * weight for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the closest template's licence id and cosine similarity, breaking ties by id."""
        similarities = np.zeros(len(self.licenses))
        for term, weight in self.vector(text).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids.astype(int)] += weight * weights
        similarities = similarities.round(9)
        return self.licenses[similarities.argmax()], float(similarities.max())


def scan_licenses(
    files: DataFrame,
    index: TemplateIndex | None = None,
    min_similarity: float = 0.7,
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add each file's ``license`` and its detection ``basis``, and drop the text column.

    The basis is ``license_file`` for a licence file itself, ``notice`` for a match in the header or
    anywhere else in the text, ``inherited``, or ``none`` with a null licence. ``similarity`` is the
    cosine similarity to the template, and ``license_path`` is the file that contains the match.

    The first passage to reach ``min_similarity`` is used, but "all rights reserved" only applies if
    no passage grants a licence. An unmatched licence file, including a null or empty one, gets
    ``NOASSERTION`` and overrides ancestor folders. If a folder has several licence files, the most
    similar is used, with ties broken by licence and then path. Paths are split on slashes; files
    with a null path inherit nothing, and null repositories are treated as a single repository.
    Duplicate rows are preserved.
    """
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    parent_segments = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    folder = record(repository=col(repository).cast("string"), steps=parent_segments)
    prepared = files.select(
        struct(*(quoted_col(name) for name in files.drop(text).columns)).alias("file"),
        col(path).alias("path"),
        when(col(path).isNotNull(), folder).alias("folder"),
        holds(try_element_at(segments, lit(-1)).rlike(LICENSE_FILE_PATTERN)).alias(
            "is_license"
        ),
        sanitize_text(text).alias("text"),
    )
    match_fn = partial(_match_licenses, index or TemplateIndex(), min_similarity)
    schema = "license string, similarity double"
    matched = with_arrow_columns(
        prepared, match_fn, schema, col("text"), col("is_license")
    )
    scanned = materialize(matched.drop("text"))

    has_own_license = col("license").isNotNull()
    license_match = when(has_own_license, _license_match_struct()).otherwise(
        col("nearest")
    )
    basis_rules = [
        (col("is_license"), "license_file"),
        (has_own_license, "notice"),
        (col("nearest").isNotNull(), "inherited"),
    ]
    return unpack_struct(
        lookup(scanned, _find_nearest_licenses(scanned), "folder"),
        "file",
        license=license_match["license"],
        basis=first_match(basis_rules, "none"),
        similarity=license_match["similarity"],
        license_path=license_match["path"],
    )


def _license_match_struct() -> Column:
    return struct("license", "similarity", "path")


def _find_nearest_licenses(scanned: DataFrame) -> DataFrame:
    """Return the ``nearest`` licence file's match for each ``folder`` at or below such a file."""
    files_with_folder = scanned.filter(col("folder").isNotNull())
    best_match = F.min(
        record(rank=-col("similarity"), finding=_license_match_struct())
    )["finding"]
    licensed_folders = (
        files_with_folder.filter("is_license")
        .groupBy(col("folder").alias("ancestor"))
        .agg(best_match.alias("finding"))
    )
    ancestor = col("folder").withField(
        "steps", F.slice("folder.steps", 1, col("depth"))
    )
    folder_ancestors = (
        materialize(files_with_folder.select("folder").distinct())
        .withColumn("depth", explode(sequence(lit(0), size("folder.steps"))))
        .withColumn("ancestor", ancestor)
    )
    licensed_ancestors = lookup(folder_ancestors, licensed_folders, "ancestor", "inner")
    return licensed_ancestors.groupBy("folder").agg(
        max_by("finding", "depth").alias("nearest")
    )


def _match_licenses(
    index: TemplateIndex, min_similarity: float, texts: pa.Array, is_license: pa.Array
) -> list[list]:
    is_license = is_license.to_pylist()
    matches = [(UNRECOGNISED, 0.0) if flag else (None, None) for flag in is_license]
    for row in np.flatnonzero(pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)):
        for license_id, similarity in map(
            index.nearest, _iter_candidate_passages(texts[row].as_py(), is_license[row])
        ):
            if similarity >= min_similarity:
                matches[row] = license_id, similarity
                if license_id != ALL_RIGHTS_RESERVED:
                    break
    return [list(column) for column in zip(*matches)]


def _iter_candidate_passages(text: str, is_license: bool) -> Iterator[str]:
    """Yield the header (or whole licence file), then each paragraph and sentence with a keyword."""
    yield text if is_license else _HEADER.match(text)[0]
    for paragraph in filter(_LICENSE_KEYWORD.search, _PARAGRAPH_BREAK.split(text)):
        yield paragraph
        yield from filter(_LICENSE_KEYWORD.search, _SENTENCE_BREAK.split(paragraph))


def _count_terms(text: str) -> Counter:
    words = _WORD.findall(text.lower())
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])
