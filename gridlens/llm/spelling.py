"""Group rare spelling variants under frequent words at edit distance 1.

A *pair* is a prefix and a suffix: one node from the forward trie and one from the reversed trie. A word has a
pair for every split point, and one for every split that skips a letter (Belazzougui, "Faster and
Space-Optimal Edit Distance 1 Dictionary", 2009). Two words differ by a substitution iff skipping a letter in each
gives the same pair, and by an insertion iff skipping a letter in the longer gives a plain split of the shorter.

All words that share a pair are therefore neighbours, and their number is at most the alphabet size plus
one. They are counted and ranked per pair, without ever building neighbour lists.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from gridlens.llm.corpus import texts
from gridlens.llm.tries import with_trie_nodes
from gridlens.operators.joins import join_skewed
from gridlens.runtime import materialize

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-z\u00C0-\u00FF"


def extract_words(
    docs: DataFrame, min_letters: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, with A-Z lowercased.

    Null and empty texts produce no words, and texts are never truncated. Duplicate rows each produce their
    words. Rows with a null id are dropped, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_letters},}}"), 0)
    ascii_lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only words, `lower` is equivalent and much faster.
    word = when(octet_length("run") == length("run"), lower("run")).otherwise(
        ascii_lowercased
    )
    return (
        texts(docs)
        .select("doc_id", explode(matches).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def count_words(
    occurrences: DataFrame, min_letters: int = 1, min_count: int = 1
) -> DataFrame:
    """Return the count ``n`` of each distinct ``word`` that meets ``min_letters`` and ``min_count``."""
    counts = (
        occurrences.filter(length("word") >= min_letters)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_variants(counts: DataFrame, dominance: int = 10) -> DataFrame:
    """Map each ``word``, with count ``n``, to the frequent word it is probably a misspelling of.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its most frequent neighbour if that is at least ``dominance`` times as frequent, otherwise null. Its ``root`` is
    the last word in the chain of forms. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Frequency ties are broken by code-point order. Rows with a null word or without a positive count are
    dropped, and counts of duplicate words are summed. Words of any length, including empty ones, are compared in
    full. Invalid UTF-8 becomes U+FFFD. Other columns are ignored. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle.")
    grouped_counts = counts.filter("word IS NOT NULL AND n > 0").groupBy(
        make_valid_utf8("word").alias("word")
    )
    words = materialize(
        with_trie_nodes(materialize(grouped_counts.agg(F.sum("n").alias("n"))))
    )

    neighbour_stats = materialize(_neighbourhoods(_prefix_suffix_pairs(words)))
    misspellings = neighbour_stats.filter(col("form_n") >= dominance * col("n")).select(
        "word_id", "form_id", "form_n"
    )
    variants = _with_roots(misspellings)
    for col_name in ("form", "root"):
        spellings = words.select(
            col("word_id").alias(f"{col_name}_id"), col("word").alias(col_name)
        )
        variants = materialize(
            join_skewed(variants, spellings, [f"{col_name}_id"], salt="word_id")
        )

    report = words.join(
        neighbour_stats.select("word_id", "n_near"), "word_id", "left"
    ).join(variants, "word_id", "left")
    return report.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _prefix_suffix_pairs(words: DataFrame) -> DataFrame:
    """Return each word's shared trie node pairs, with 0 or 1 letters ``skipped`` between ``prefix`` and ``suffix``."""
    with_letters = words.withColumn("letters", array_remove(split("word", ""), ""))
    splits = with_letters.select("*", posexplode("prefixes").alias("at", "prefix"))
    pairs = splits.withColumn("skipped", explode(lit([0, 1]))).selectExpr(
        "word_id",
        "n",
        "prefix",
        "get(suffixes, size(letters) - at - skipped) AS suffix",
        "skipped",
        # Deleting any letter in a run of identical letters gives the same word, so count it only once.
        "int(skipped = 1 AND NOT get(letters, at) <=> get(letters, at - 1)) AS shortens",
    )
    return pairs.filter("suffix IS NOT NULL")


def _neighbourhoods(pairs: DataFrame) -> DataFrame:
    """For each word with neighbours, count them and pick the most frequent (itself included) as its candidate form."""
    pair_window = Window.partitionBy("prefix", "suffix")
    n_words = count("*").over(pair_window)
    n_skipping = F.sum("skipped").over(pair_window)
    n_substitutions_or_deletions = (
        n_skipping - 1 + col("shortens") * (n_words - n_skipping)
    )
    n_neighbours = when(col("skipped") == 1, n_substitutions_or_deletions).otherwise(
        F.sum("shortens").over(pair_window)
    )
    most_frequent = F.min(struct((-col("n")).alias("rarity"), "word_id")).over(
        pair_window
    )
    pair_stats = pairs.select(
        "word_id", "n", n_neighbours.alias("n_near"), most_frequent.alias("best")
    ).filter("n_near > 0")
    word_stats = pair_stats.groupBy("word_id", "n").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    return word_stats.selectExpr(
        "word_id", "n", "n_near", "best.word_id AS form_id", "-best.rarity AS form_n"
    )


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add ``root_id`` by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    variants = variants.withColumn("root_id", col("form_id"))
    while True:
        next_hops = variants.selectExpr("word_id AS root_id", "root_id AS beyond")
        joined = materialize(
            join_skewed(variants, next_hops, ["root_id"], salt="word_id", how="left")
        )
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return variants
        variants = joined.withColumn("root_id", coalesce("beyond", "root_id")).drop(
            "beyond"
        )
