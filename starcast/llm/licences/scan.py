"""Match text to licence templates using the Dice coefficient over word bigrams.

Matching is a single projection of built-in functions, so it needs no shuffle or Python UDF.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.binding import let
from starcast.llm.common.rows import Passengers
from starcast.llm.licences.templates import Template, built_in_templates
from starcast.operators.sizing import repartition_across_cores

# Templates are embedded in the query plan as literals, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 2**23

_WORD = r"[\p{L}\p{N}]+"
# Delimiters for blocks (a blank line), paragraphs (a line without words, such as a bare comment
# marker), lines and sentences. A multi-paragraph comment counts as one block.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*+\n", r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|[.!?]\s")
_TEMPLATES_TYPE = (
    "array<struct<licence: string, terms: string, bigrams: array<string>>>"
)
_MATCHES_TYPE = "array<struct<licence: string, terms: string, dice: double>>"


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Add a ``licences`` column listing the licences found in each ``text``, best match first.

    The whole text and each of its blocks, paragraphs, lines and sentences is normalised to
    lower-case alphanumeric words. Each such passage matches the most similar template, provided
    the Dice coefficient of their bigram sets is at least ``min_dice``.

    Each entry has the ``licence``, its category of ``terms``, and the highest ``dice`` of any
    passage. Ties go to the licence that sorts first. A text that is null or has fewer than two
    words has no matches. Rows are scanned independently, regardless of id.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be in (0, 1].")
    templates = built_in_templates() if templates is None else templates
    bigram_sets = _compute_bigram_sets(
        docs.sparkSession, [template.text for template in templates]
    )
    templates_col = F.array(*map(_template_literal, templates, bigram_sets)).cast(
        _TEMPLATES_TYPE
    )
    anchors = select_anchor_words(bigram_sets, min_dice)

    def has_anchor(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchors))

    text = F.col("text")
    passages = F.array_distinct(
        F.concat(F.array(text), *(F.split(text, sep) for sep in _PASSAGE_DELIMITERS))
    )
    candidates = F.filter(F.transform(passages, normalised_words), has_anchor)
    matches = F.transform(
        candidates,
        lambda words: _find_best_match(bigrams(words), templates_col, min_dice),
    )
    licences = F.when(
        has_anchor(normalised_words(text)),
        _best_match_per_licence(F.array_compact(matches)),
    )
    rows, passthrough = Passengers.board(docs, "text")
    scanned = repartition_across_cores(rows).withColumn(
        "licences", licences.otherwise(F.array().cast(_MATCHES_TYPE))
    )
    return passthrough.alight(scanned, "licences")


def normalised_words(text: Column) -> Column:
    """Tokenise ``text`` into lower-case alphanumeric words, normalising "licence" to "license"."""
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0
    )


def bigrams(words: Column) -> Column:
    """Return the distinct pairs of adjacent ``words``, each joined by a space."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(
        F.transform(
            first_words, lambda word, i: F.concat(word, F.lit(" "), words[i + 1])
        )
    )


def select_anchor_words(
    templates: Sequence[Sequence[str]], min_dice: float
) -> list[str]:
    """Select words for prefiltering: every passage that matches a template contains at least one.

    A match shares at least ``min_dice / (2 - min_dice)`` of the template's bigrams, so it must
    overlap any subset larger than the remainder (prefix filtering). Long words are preferred
    because they tend to be rare.
    """
    anchors = set()
    for pairs in templates:
        words = sorted(
            (max(pair.split(" "), key=len) for pair in pairs), key=len, reverse=True
        )
        min_overlap = math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
        anchors.update(words[: len(pairs) - min_overlap + 1])
    return sorted(anchors)


def _compute_bigram_sets(spark: SparkSession, texts: list[str]) -> list[list[str]]:
    """Compute each template's bigrams with the same Spark expressions used for documents."""
    if sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters."
        )
    words = F.transform(
        F.from_json(F.lit(json.dumps(texts)), "array<string>"), normalised_words
    )
    bigram_sets = spark.sql("SELECT 1").select(F.transform(words, bigrams)).first()[0]
    if not all(bigram_sets):
        raise ValueError("A template needs at least two words.")
    return bigram_sets


def _template_literal(template: Template, pairs: list[str]) -> Column:
    bigram_array = F.split(F.lit(",".join(pairs)), ",")
    return F.struct(F.lit(template.licence), F.lit(template.terms), bigram_array)


def _find_best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the best template match for a bigram set, or null if none reaches ``min_dice``.

    The first field, ``rank``, is the negated Dice coefficient, so better matches sort first.
    """

    def match_templates(passage_bigrams: Column) -> Column:
        def dice(overlap: Column, template: Column) -> Column:
            return 2 * overlap / (F.size(passage_bigrams) + F.size(template.bigrams))

        def passes_size_filter(template: Column) -> Column:
            return (
                dice(
                    F.least(F.size(passage_bigrams), F.size(template.bigrams)), template
                )
                >= min_dice
            )

        def score_template(template: Column) -> Column:
            score = dice(
                F.size(F.array_intersect(passage_bigrams, template.bigrams)), template
            )
            return F.struct(
                (-score).alias("rank"),
                template.licence.alias("licence"),
                template.terms.alias("terms"),
            )

        matches = F.transform(F.filter(templates, passes_size_filter), score_template)
        return F.array_min(F.filter(matches, lambda match: -match.rank >= min_dice))

    return let(passage, match_templates)


def _best_match_per_licence(matches: Column) -> Column:
    def append_if_new(acc: Column, match: Column) -> Column:
        entry = F.array(F.struct(match.licence, match.terms, -match.rank)).cast(
            _MATCHES_TYPE
        )
        return F.when(F.array_contains(acc.licence, match.licence), acc).otherwise(
            F.concat(acc, entry)
        )

    return F.aggregate(
        F.sort_array(matches), F.array().cast(_MATCHES_TYPE), append_if_new
    )
