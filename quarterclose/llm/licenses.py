"""License scanning: match passages to templates by the Dice coefficient of their word bigrams.

A document's passages are its lines, its paragraphs and its full text, so one-line notices, file headers and
license files are all detected. Only built-in functions are used, and no text is shuffled: exact bounds prune
nearly all documents and passages map-side, and each remaining distinct passage is joined once against an
inverted index of the templates.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.text import build_in_predicate
from quarterclose.llm.license_templates import build_standard_templates
from quarterclose.llm.rows import text_or_empty
from quarterclose.operators.frames import with_columns_no_inline, require_columns
from quarterclose.operators.joins import skew_safe_join
from quarterclose.workspace import materialize

MIN_DICE_PERCENT = 80

# Copyright holders and years vary between copies and are not part of the license text.
_COPYRIGHT_PATTERN = r"(?<![\p{L}\p{N}])(?:(?:copyright|\(c\)|©) *){1,3}\d{4}[^\n.]{0,100}?(?:[\n.]|\z| (?=all rights))"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted detected ``licenses``, and best ``license`` with its ``dice`` score.

    ``templates`` are (license, text) pairs. Matching ignores case, punctuation, layout, copyright notices and the
    "licence"/"license" spelling. Each passage is assigned the license of the template with the highest Dice
    coefficient, provided it is at least ``min_percent`` percent. Ties go to the license that sorts first.

    Rows with no match, including those with null or empty text or a null id, get an empty list and null
    ``license`` and ``dice``. Rows that share an id each get the combined matches for that id.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The Dice threshold must be above 0 and at most 100 percent.")
    texts = require_columns(documents, ["doc_id", "text"]).select(
        "doc_id", text_or_empty().alias("text")
    )
    index = _build_template_index(
        documents.sparkSession,
        build_standard_templates() if templates is None else templates,
    )
    passages = _with_bigrams(
        _split_passages(_filter_by_keyword(texts, index, min_percent))
    )
    candidates = materialize(_filter_candidate_passages(passages, index, min_percent))
    matches = _find_best_matches(
        candidates.drop("doc_id").distinct(), index, min_percent
    )
    doc_matches = (
        skew_safe_join(candidates.select("doc_id", "passage"), matches, ["passage"])
        .groupBy("doc_id")
        .agg(
            F.min("match").alias("match"),
            F.sort_array(F.collect_set("match.license")).alias("licenses"),
        )
    )
    return skew_safe_join(
        texts.select("doc_id"), doc_matches, ["doc_id"], "left"
    ).select(
        "doc_id",
        "match.license",
        (-F.col("match.negated_dice")).alias("dice"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _filter_by_keyword(
    texts: DataFrame, index: DataFrame, min_percent: int
) -> DataFrame:
    """Keep texts that contain at least one template keyword. No other text can have a matching passage.

    Prefix filtering: a match must contain one of the template's longest bigrams, and thus that bigram's longer word.
    """
    size = F.col("template_size")
    n_remaining = (
        size
        + 1
        - F.row_number().over(
            Window.partitionBy("template").orderBy(-F.length("bigram"), "bigram")
        )
    )
    prefix_bigrams = index.withColumn(
        "is_needed", _meets_dice_threshold(n_remaining, n_remaining, size, min_percent)
    ).filter("is_needed")
    first, second = (F.substring_index("bigram", " ", side) for side in (1, -1))
    keywords = _collect_distinct_values(
        prefix_bigrams,
        F.when(F.length(first) > F.length(second), first).otherwise(second),
    )
    tokenized = texts.withColumn("words", _words(F.lower("text")))
    return tokenized.filter(
        f"exists(words, word -> {build_in_predicate('word', keywords)})"
    ).drop("words")


def _filter_candidate_passages(
    passages: DataFrame, index: DataFrame, min_percent: int
) -> DataFrame:
    """Drop bigrams missing from the index, then drop passages with too few left to reach the threshold."""
    is_indexed = build_in_predicate(
        "bigram", _collect_distinct_values(index, F.col("bigram"))
    )
    filtered = with_columns_no_inline(
        passages, {"known": F.expr(f"filter(bigrams, bigram -> {is_indexed})")}
    )
    n_indexed = F.size("known")
    return filtered.filter(
        (n_indexed > 0)
        & _meets_dice_threshold(n_indexed, F.col("size"), n_indexed, min_percent)
    ).drop("bigrams")


def _find_best_matches(
    passages: DataFrame, index: DataFrame, min_percent: int
) -> DataFrame:
    """Return each passage's best ``match``, as a struct that sorts better matches first."""
    size = F.col("size")
    template_size = F.col("template_size")
    bigrams = passages.select("passage", "size", F.explode("known").alias("bigram"))
    # Length filter: the overlap cannot exceed the smaller set, which rules out templates of a very different size.
    length_filter = _meets_dice_threshold(
        F.least(size, template_size), size, template_size, min_percent
    )
    shared_bigrams = skew_safe_join(bigrams, index, ["bigram"]).filter(length_filter)
    pairs = shared_bigrams.groupBy(
        "passage", "size", "template", "license", "template_size"
    ).count()
    match = F.struct(
        (-2 * F.col("count") / (size + template_size)).alias("negated_dice"), "license"
    )
    matching_pairs = pairs.filter(
        _meets_dice_threshold(F.col("count"), size, template_size, min_percent)
    )
    return matching_pairs.groupBy("passage").agg(F.min(match).alias("match"))


def _meets_dice_threshold(
    n_common: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether the Dice coefficient of two sets meets the threshold, using integer arithmetic."""
    return 200 * n_common >= min_percent * (size + other_size)


def _split_passages(texts: DataFrame) -> DataFrame:
    """Explode each row's ``text`` into distinct passages: its lines, its paragraphs and the full text."""
    parts = F.concat(
        F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), F.array("text")
    )
    passages = texts.select("doc_id", F.explode(F.array_distinct(parts)).alias("text"))
    return passages.withColumn("passage", F.xxhash64("text"))


def _words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(lowercase_text, F.lit("licenc"), F.lit("licens")),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Replace ``text`` with its distinct ``bigrams`` and their count, ``size``."""
    words = _words(F.regexp_replace(F.lower("text"), _COPYRIGHT_PATTERN, " "))
    tokenized = with_columns_no_inline(passages, {"words": words}).drop("text")
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.transform(
        next_words, lambda word, i: F.concat(F.get("words", i), F.lit(" "), word)
    )
    passage_bigrams = with_columns_no_inline(
        tokenized, {"bigrams": F.array_distinct(bigrams)}
    ).drop("words")
    return passage_bigrams.withColumn("size", F.size("bigrams").cast("bigint"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index: one row per ``bigram`` and ``template``, with ``license`` and ``template_size``."""
    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    schema = pa.schema(
        {"template": pa.int32(), "license": pa.string(), "text": pa.string()}
    )
    template_bigrams = _with_bigrams(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)
    )
    bigram = F.explode("bigrams").alias("bigram")
    size = F.col("size").alias("template_size")
    return materialize(template_bigrams.select(bigram, "template", "license", size))


def _collect_distinct_values(index: DataFrame, column: Column) -> list[str]:
    """Collect the index's distinct words or bigrams. The result is bounded by the templates already on the driver."""
    return sorted(set(index.select(column).toArrow()[0].to_pylist()))
