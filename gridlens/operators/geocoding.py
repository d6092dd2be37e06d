"""Geocoding of user-entered text against the gazetteer.

The gazetteer is always deduplicated to one row per lookup key before it is joined to the requests, so
neither a popular query nor a common name causes join fan-out.
"""

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bitwise_not,
    col,
    concat,
    create_map,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from gridlens.functions.geo import has_position
from gridlens.operators.arrow import Columns, map_rows
from gridlens.operators.cleaning import keep_first, keep_last
from gridlens.operators.joins import join_skewed
from gridlens.runtime import materialize, spread

# Shorter phrases are prone to false positives, so their misspelt and partial matches are penalised.
MIN_FUZZY_MATCH_LENGTH = 5
# Weight per matched letter, by match type.
MATCH_WEIGHTS = {"name": 1.0, "misspelt": 0.8, "partial": 0.7, "partial_misspelt": 0.5}

# Stands for any single letter in a spelling variant. Tokenised words never contain this character.
_WILDCARD = "?"
_RANKING_COLUMNS = ["score", "seniority", "guess"]


def name_key(text: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def build_gazetteer(places: DataFrame) -> DataFrame:
    """Return the lowest-id place with a valid position per ``name_key``, and the candidate count (``n_candidates``)."""
    valid_places = places.filter(has_position()).select(
        name_key("place_name").alias("name_key"), "place_id", "latitude", "longitude"
    )
    return keep_first(
        valid_places.filter("name_key IS NOT NULL"),
        ["name_key"],
        ["place_id"],
        count="n_candidates",
    )


def geocode(requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join distinct requests to a lookup table keyed by ``name_key``, such as :func:`build_gazetteer` returns."""
    keyed_requests = requests.distinct().withColumn("name_key", name_key("place_text"))
    return join_skewed(keyed_requests, lookup_df, ["name_key"], "request_id", "left")


def request_outcome(n_results: Column) -> Column:
    """Classify a geocoded request as ``empty``, ``not_found``, ``no_stations`` or ``ok``."""
    return (
        when(col("name_key").isNull(), "empty")
        .when(col("place_id").isNull(), "not_found")
        .when(n_results > 0, "ok")
        .otherwise("no_stations")
    )


def geocode_free_text(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Fuzzy-match each request to its most likely place, tolerating accents, extra words and one typo.

    Exact matches take precedence. Otherwise every word n-gram of the full text is looked up among the word
    n-grams of the place names. The match covering the most letters is chosen, and partial names are penalised
    by how many names share them. A typo is one insertion, deletion, substitution or transposition of adjacent
    letters. ``match`` gives the match type, or null if no place was found. ``score`` is the number of matched
    letters after those penalties; a score below about 2 indicates very low confidence.
    """
    names = materialize(_with_words(build_gazetteer(places)))
    exact_df = materialize(geocode(requests, names.drop("words")))
    unmatched_df = exact_df.filter("place_id IS NULL AND name_key IS NOT NULL")
    texts = materialize(
        _with_words(
            unmatched_df.groupBy("name_key").agg(F.min("request_id").alias("text_id"))
        )
    )

    # Allow one word and one letter more than the longest name, to cover an inserted space or letter.
    max_words, max_letters = names.agg(
        F.max(size("words")), F.max(length(array_join("words", "")))
    ).first()
    phrases = spread(texts).select(
        "text_id", _explode_phrases(lit((max_words or 0) + 1))
    )
    phrases = materialize(phrases.filter(length("phrase") <= (max_letters or 0) + 1))
    spellings = spread(phrases.select("phrase").distinct(), "phrase").select(
        "phrase", _explode_spelling_hashes(_wildcard_variants())
    )
    # Force a sort-merge join: the planner ignores exploded rows, so it badly underestimates both sides.
    phrase_matches = keep_last(
        spellings.hint("merge").join(_best_candidate_per_spelling(names), "spelling"),
        ["phrase"],
        _RANKING_COLUMNS,
    )
    best_matches = keep_last(
        join_skewed(phrases, materialize(phrase_matches), ["phrase"], "text_id"),
        ["text_id"],
        _RANKING_COLUMNS,
    )

    fuzzy_lookup = texts.join(best_matches, "text_id").select("name_key", "guess")
    exact_candidate = _candidate_struct(lit("exact"), length("name_key").cast("double"))
    best_candidate = when(col("place_id").isNotNull(), exact_candidate).otherwise(
        col("guess")
    )
    resolved = join_skewed(exact_df, fuzzy_lookup, ["name_key"], "request_id", "left")
    return resolved.withColumn("best", best_candidate).select("request_id", "best.*")


def _candidate_struct(match_type: Column, score: Column) -> Column:
    return struct(
        "place_id",
        "latitude",
        "longitude",
        match_type.alias("match"),
        score.alias("score"),
    )


def _normalise_unicode(batch: pa.RecordBatch) -> Columns:
    return {"_decomposed": pc.utf8_normalize(batch["name_key"], "NFKD")}


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenise ``name_key`` into ``words``, stripping accents, apostrophes and punctuation."""
    decomposed = map_rows(
        spread(df), df.columns, _normalise_unicode, "_decomposed string", 10_000
    )
    cleaned = regexp_replace(lower("_decomposed"), r"[\p{M}'’]", "")
    return decomposed.withColumn(
        "words", array_remove(split(cleaned, r"[^\p{L}\p{N}]+"), "")
    ).drop("_decomposed")


def _explode_phrases(max_words: Column) -> Column:
    """Explode ``words`` into distinct n-grams of up to ``max_words`` words, concatenated without spaces."""

    def build_ngrams(_word: Column, index: Column) -> Column:
        lengths = sequence(lit(1), least(max_words, size("words") - index))
        return transform(
            lengths, lambda n: array_join(F.slice("words", index + 1, n), "")
        )

    return explode(array_distinct(flatten(transform("words", build_ngrams)))).alias(
        "phrase"
    )


def _edit_variants(replacement: str, n_replaced: int) -> Column:
    """Return variants of ``phrase`` with ``n_replaced`` letters replaced by a SQL expression at each position ``at``."""
    positions = f"sequence(1, greatest(length(phrase) - {n_replaced} + 1, 1))"
    return expr(
        f"transform({positions}, at -> overlay(phrase, {replacement}, at, {n_replaced}))"
    )


def _wildcard_variants() -> Column:
    return _edit_variants(f"'{_WILDCARD}'", 1)


def _explode_spelling_hashes(*variants: Column) -> Column:
    """Explode into one row for the hash of ``phrase`` itself (``variant`` 0) and one per variant hash."""
    hashes = transform(
        concat(array("phrase"), *variants), lambda spelling: xxhash64(spelling)
    )
    return posexplode(hashes).alias("variant", "spelling")


def _best_candidate_per_spelling(names: DataFrame) -> DataFrame:
    """Return the top-ranked candidate (``guess``) for each spelling variant of the place names' word n-grams.

    A query phrase is within one typo of an n-gram if and only if it equals one of these variants,
    either unchanged or with one letter replaced by the wildcard.
    """
    ngrams = spread(names).select(
        "place_id", "latitude", "longitude", "words", _explode_phrases(size("words"))
    )
    ngrams = ngrams.withColumn(
        "is_whole", col("phrase") == array_join("words", "")
    ).drop("words")
    ngrams = keep_first(ngrams, ["phrase", "is_whole"], ["place_id"], count="n_names")

    insertions = _edit_variants(f"'{_WILDCARD}'", 0)
    deletions = _edit_variants("''", 1)
    transpositions = _edit_variants("reverse(substr(phrase, at, 2))", 2)
    spellings = spread(ngrams, "phrase").select(
        "*",
        _explode_spelling_hashes(
            _wildcard_variants(), insertions, deletions, transpositions
        ),
    )
    is_misspelt = col("variant") > 0
    match_type = when(
        col("is_whole"), when(is_misspelt, "misspelt").otherwise("name")
    ).otherwise(when(is_misspelt, "partial_misspelt").otherwise("partial"))
    weight = create_map(
        *[lit(item) for pair in MATCH_WEIGHTS.items() for item in pair]
    )[match_type]
    ambiguity = when(col("is_whole"), 1.0).otherwise(sqrt("n_names"))
    n_letters = length("phrase")
    length_factor = when(match_type == "name", 1.0).otherwise(
        least(n_letters / MIN_FUZZY_MATCH_LENGTH, lit(1.0))
    )
    scored = spellings.withColumn(
        "score",
        weight * length_factor * (n_letters - is_misspelt.cast("int")) / ambiguity,
    ).select(
        "spelling",
        "score",
        bitwise_not("place_id").alias("seniority"),
        _candidate_struct(match_type, col("score")).alias("guess"),
    )
    return keep_last(scored.filter("score > 0"), ["spelling"], _RANKING_COLUMNS)
