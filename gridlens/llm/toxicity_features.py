"""Dense features for toxicity classification, and the supporting lexicon learnt from labelled texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, log, struct, transform, try_divide, when

from gridlens.llm.batches import map_text_slices, iter_text_slices
from gridlens.llm.words import Words
from gridlens.operators.arrow import Columns, matrix_to_column, column_to_numpy

# Common English insults and swear words, which are counted regardless of the training labels.
INSULTS = """
    asshole bastard bitch clown crap cretin disgusting dumb dumbass filth fool freak fuck fucking garbage idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash ugly whore worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú usted ustedes tus
""".split()
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Each pattern defines one feature: the fraction of a text's words that match it.
STYLE_PATTERNS = {
    "capitalised": r"\p{Lu}",
    "shouted": r"\p{Lu}{3}",
    "punctuated": r"\pP",
    "exclaimed": r"[!?]",
    "obfuscated": r"[A-Za-z][0-9@$!*#%]+[A-Za-z]|[A-Za-z][._-][A-Za-z][._-][A-Za-z]",
}
# A term is a whole word (0) or a prefix of this many characters, which also matches inflected forms.
TERM_LENGTHS = (0, 5, 7)
FEATURES = (
    "log_words",
    *[
        f"{source}_{metric}"
        for source in (
            "insults",
            *[f"terms_{length}" for length in TERM_LENGTHS],
            "offence",
        )
        for metric in ("count", "weight", "density")
    ],
    "second_person",
    "second_person_proximity",
    *STYLE_PATTERNS,
)

# Minimum G statistic for a term's association with the label to be significant (p is about 0.0005).
MIN_EVIDENCE = 12.0
FOLDS = 5


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms associated with toxic text.

    ``terms`` has a ``length`` from ``TERM_LENGTHS``, the ``term``, and ``weights`` between 0 and 1.
    There is one out-of-fold weight per fold, plus a weight learnt from all folds at index ``FOLDS``.
    Training examples use out-of-fold weights to prevent label leakage through rare words.
    """

    terms: pa.Table

    @staticmethod
    def learn(examples_df: DataFrame, base_rate: float) -> "Lexicon":
        """Learn all terms significantly associated with ``label`` 1, whose overall frequency is ``base_rate``."""

        def compute_g_statistic(n_texts: Column, n_toxic: Column) -> Column:
            toxic_rate = try_divide(n_toxic, n_texts)
            kl_divergence = _log_likelihood_term(
                toxic_rate, base_rate
            ) + _log_likelihood_term(1 - toxic_rate, 1 - base_rate)
            return when(toxic_rate > (1 + base_rate) / 2, 2 * n_texts * kl_divergence)

        def compute_weight(counts: Column) -> Column:
            is_significant = (
                compute_g_statistic(counts.texts, counts.toxic) >= MIN_EVIDENCE
            )
            return when(
                is_significant, (counts.toxic / (counts.texts + 1)) ** 2
            ).otherwise(0.0)

        partial_counts_df = map_text_slices(
            examples_df,
            _count_terms,
            "length int, term string, fold int, texts long, toxic long",
        )
        out_of_fold_counts = [
            struct(
                *[
                    expr(f"sum(if(fold = {fold}, 0, {name}))").alias(name)
                    for name in ("texts", "toxic")
                ]
            )
            for fold in range(FOLDS + 1)
        ]
        by_term = partial_counts_df.repartition("length", "term").groupBy(
            "length", "term"
        )
        counts_df = by_term.agg(array(*out_of_fold_counts).alias("counts"))
        significant_df = counts_df.withColumn(
            "weights", transform("counts", compute_weight)
        ).filter("array_max(weights) > 0")
        return Lexicon(significant_df.select("length", "term", "weights").toArrow())

    def features(self, texts: pa.Array, folds: pa.Array) -> pa.Array:
        """Return an array of ``FEATURES`` for each text, using the weights that exclude its fold."""
        batches = iter_text_slices([pa.record_batch({"text": texts, "fold": folds})])
        matrices = [np.column_stack(list(self._measure(batch))) for batch in batches]
        return matrix_to_column(np.vstack([np.empty((0, len(FEATURES))), *matrices]))

    def _measure(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = Words.of(batch["text"])
        raw_vocab, normalized_vocab, vocab_idx = _normalize_spellings(words)
        text_idx = np.repeat(np.arange(len(batch)), words.counts)
        n_words = np.maximum(words.counts, 1)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            nonzero_idx = np.flatnonzero(word_values != 0)
            return np.bincount(
                text_idx[nonzero_idx], word_values[nonzero_idx], minlength=len(batch)
            )

        yield np.log1p(words.counts)
        source_weights = [
            _to_numpy_mask(pc.is_in(normalized_vocab, pa.array(INSULTS)))[vocab_idx]
        ]
        source_weights += [
            self._weights(
                normalized_vocab,
                length,
                vocab_idx,
                column_to_numpy(batch, "fold")[text_idx],
            )
            for length in TERM_LENGTHS
        ]
        offence_weights = np.max(source_weights, axis=0)
        for weights in (*source_weights, offence_weights):
            total = sum_per_text(weights)
            yield from (sum_per_text(weights > 0), total, total / n_words)

        is_second_person = _to_numpy_mask(
            pc.is_in(normalized_vocab, pa.array(SECOND_PERSON))
        )[vocab_idx]
        yield sum_per_text(is_second_person) / n_words
        yield sum_per_text(
            _weight_by_pronoun_distance(offence_weights, is_second_person, text_idx)
        )
        for pattern in STYLE_PATTERNS.values():
            yield sum_per_text(
                _to_numpy_mask(pc.match_substring_regex(raw_vocab, pattern))[vocab_idx]
            ) / n_words

    def _weights(
        self,
        normalized_vocab: pa.Array,
        length: int,
        vocab_idx: np.ndarray,
        folds: np.ndarray,
    ) -> np.ndarray:
        """Look up each word's weight for the given term length."""
        terms = self.terms.filter(pc.equal(self.terms["length"], length))
        weights = np.append(
            pc.list_flatten(terms["weights"]).to_numpy(), np.zeros(FOLDS + 1)
        ).reshape(-1, FOLDS + 1)
        term_idx = (
            pc.index_in(
                _truncate_terms(normalized_vocab, length),
                terms["term"].combine_chunks(),
            )
            .fill_null(-1)
            .to_numpy()
        )
        return weights[term_idx[vocab_idx], folds]


def _normalize_spellings(words: Words) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the raw vocabulary, its normalized lowercase form, and each word's vocabulary index."""
    vocab, vocab_idx = words.vocabulary()
    raw_vocab = vocab.cast(pa.string())
    normalized_vocab = pc.utf8_trim(
        pc.utf8_lower(raw_vocab),
        string.punctuation.replace("$", "").replace("@", "") + "¡¿«»„“”‘’…",
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized_vocab = pc.replace_substring(normalized_vocab, symbol, letter)
    return raw_vocab, normalized_vocab, vocab_idx


def _truncate_terms(terms: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(terms, 0, length) if length else terms


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency per fold in a batch, both overall and among toxic texts."""
    words = Words.of(batch["text"])
    _, normalized_vocab, vocab_idx = _normalize_spellings(words)
    text_idx = np.repeat(np.arange(len(batch)), words.counts)
    count_tables = []
    for length in TERM_LENGTHS:
        terms = _truncate_terms(normalized_vocab, length).dictionary_encode()
        pairs, _ = np.unique(
            terms.indices.to_numpy()[vocab_idx].astype(np.int64) * len(batch)
            + text_idx,
            return_counts=True,
        )
        term_idx, row_idx = np.divmod(pairs, len(batch))
        term_fold_keys = term_idx * FOLDS + column_to_numpy(batch, "fold")[row_idx]
        n_texts = np.bincount(term_fold_keys)
        observed_keys = np.flatnonzero(n_texts)
        columns = {
            "length": np.full(len(observed_keys), length),
            "term": terms.dictionary.take(observed_keys // FOLDS),
            "fold": observed_keys % FOLDS,
            "texts": n_texts[observed_keys],
            "toxic": np.bincount(
                term_fold_keys, column_to_numpy(batch, "label")[row_idx]
            )[observed_keys].astype(np.int64),
        }
        count_tables.append(pa.table(columns))
    counts = pa.concat_tables(count_tables)
    return {name: counts[name] for name in counts.column_names}


def _weight_by_pronoun_distance(
    offence_weights: np.ndarray, is_second_person: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Divide each word's offence weight by its distance to the nearest second-person pronoun in the same text."""
    proximity_weights = np.zeros(len(offence_weights))
    offence_idx = np.flatnonzero(offence_weights)
    pronoun_idx = np.flatnonzero(is_second_person)
    if len(pronoun_idx):
        nearest_idx = pronoun_idx.take(
            np.searchsorted(pronoun_idx, offence_idx) + np.array([[-1], [0]]),
            mode="clip",
        )
        inverse_distance = (
            text_idx[nearest_idx] == text_idx[offence_idx]
        ) / np.maximum(np.abs(nearest_idx - offence_idx), 1)
        proximity_weights[offence_idx] = offence_weights[
            offence_idx
        ] * inverse_distance.max(axis=0)
    return proximity_weights


def _log_likelihood_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
