"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of lexicon words, their proximity to second-person pronouns, and rates of uppercase letters,
punctuation and obfuscation. One lexicon is a fixed list. The others contain words and stems learned from the
labels, so they cover the languages and slang present in the corpus.

The labelled sample is split into folds. Training features use out-of-fold lexicons, and calibration uses out-of-fold
predictions. Both steps therefore treat labelled texts like unseen data, which guards against label leakage.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import sum_of
from airtraffic.llm import trees
from airtraffic.llm.batches import (
    as_bytes,
    chunked_udf,
    distinct,
    list_array,
    map_text_chunks,
)
from airtraffic.llm.corpus import select_id_and_text
from airtraffic.llm.words import Words, mix64, split_words
from airtraffic.operators.relational import broadcast_if_small
from airtraffic.sources.scratch import materialize_with_metrics

# Common English terms of abuse.
ABUSIVE_WORDS = (
    "asshole bastard bitch cretin cunt dickhead dumb dumbass fuck fucker fucking idiot idiots imbecile jerk loser "
    "losers moron morons motherfucker scum scumbag shit slut stupid twat wanker whore"
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = "you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus usted"
# Leetspeak digits and symbols, and the letters they map to.
LEETSPEAK_SUBSTITUTIONS = (b"013457@$", b"oieastas")

NUM_FOLDS = 4
STEM_BYTES = (5, 6, 7)
PROXIMITY_WINDOW_WORDS = 5
PEAK_WINDOW_WORDS = 100
MAX_LEXICON_TERMS = 20_000
# Log-likelihood ratio thresholds (against term-label independence) for lexicon inclusion and for a strong match.
MIN_EVIDENCE = 3.0
STRONG_EVIDENCE = 8.0
# A term's toxic rate must exceed the prior by at least this fraction of the gap between the prior and 1.
MIN_PURITY = 0.5


def _build_byte_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_WORD_BYTE_TABLE = _build_byte_table(_LETTERS + string.digits.encode())
_LEETSPEAK_TABLE = bytes.maketrans(*LEETSPEAK_SUBSTITUTIONS)
_BYTE_CLASSES = [
    _build_byte_table(members)
    for members in (
        _LETTERS,
        string.ascii_uppercase.encode(),
        string.punctuation.encode(),
        b"!?",
        LEETSPEAK_SUBSTITUTIONS[0] + b"*",
    )
]


class Lexicon:
    """Evidence scores for hashed terms. A hash prefix filter skips the binary search for nearly all absent terms."""

    def __init__(self, terms: np.ndarray, evidence: np.ndarray) -> None:
        order = np.argsort(terms)
        self.terms = terms[order]
        self.evidence = evidence[order]
        self.prefixes = np.zeros(1 << 18, bool)
        self.prefixes[terms >> 46] = True

    @classmethod
    def of(cls, words: str) -> "Lexicon":
        terms = split_words([words.encode()]).hashes()
        return cls(terms, np.ones(len(terms)))

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return the evidence score for each term, or 0 if it is not in the lexicon."""
        candidates = np.flatnonzero(self.prefixes[(terms >> 46).view(np.int64)])
        idx = np.searchsorted(self.terms, terms[candidates], "right") - 1
        scores = np.zeros(len(terms), np.float32)
        scores[candidates] = np.where(
            self.terms[idx] == terms[candidates], self.evidence[idx], 0
        )
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ensembles: Sequence[list[trees.Tree]]
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pa.Array) -> pa.Array:
        features = compute_dense_features(texts, self.lexicon)
        margins = np.mean(
            [trees.predict_log_odds(ensemble, features) for ensemble in self.ensembles],
            axis=0,
        )
        return pa.array(np.interp(margins, *self.calibration))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    learning_rate: float = 0.25,
) -> ToxicityModel:
    """Fit a model on the full texts of at most `max_examples` documents present in `labels` (`doc_id`, `toxic`).

    Null ids, null labels and extra columns are ignored. Texts are deduplicated and count as toxic if any of their
    labels is toxic. With only one class, the model always predicts that class; with no labels, it always predicts 0.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("toxic").cast("boolean").alias("toxic"),
    )
    matched_labels = (
        typed_labels.dropna()
        .join(select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), F.desc("toxic")).limit(
        max_examples
    )
    examples, counts = materialize_with_metrics(
        select_id_and_text(docs)
        .join(broadcast_if_small(sample, max_examples), "doc_id")
        .groupBy(_valid_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.hash("text"), NUM_FOLDS)),
        rows=F.count("*"),
        toxic=F.count_if("toxic"),
    )
    prior = counts["toxic"] / max(counts["rows"], 1)
    if prior in (0, 1):
        return ToxicityModel(
            Lexicon.of(""), [[trees.Tree(0.0)]], (np.zeros(1), np.array([prior]))
        )

    lexicons = _learn_lexicons(examples, prior)
    features, toxic, fold = _build_training_set(examples, lexicons, max_examples)
    ensembles = [
        trees.fit_boosted_trees(
            features[fold != k], toxic[fold != k], num_trees, max_depth, learning_rate
        )
        for k in range(NUM_FOLDS)
    ]
    margins = np.choose(
        fold, [trees.predict_log_odds(ensemble, features) for ensemble in ensembles]
    )
    return ToxicityModel(
        lexicons[NUM_FOLDS], ensembles, trees.fit_isotonic(margins, toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the calibrated probability that each row's full `text` is toxic as the `output` column.

    Scores depend only on the text, so duplicate rows get the same score. Null text is treated as empty.
    """
    return docs.withColumn(output, _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_toxicity_score(model) < threshold)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _toxicity_score(model: ToxicityModel) -> Column:
    return chunked_udf(model.score, "double")(_valid_text())


def _extract_terms(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Return the lowercased, leetspeak-normalised words, and hash arrays for the full words and each stem length."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), "[\u00a0-\u00bf\u2000-\u206f]", " "
    )
    words = split_words(
        [text.translate(_LEETSPEAK_TABLE) for text in as_bytes(normalised)],
        _WORD_BYTE_TABLE,
    )
    lengths = words.ends - words.starts
    stems = [
        mix64(
            words.load(words.starts, np.minimum(lengths, size)) + np.uint64(size << 56)
        )
        for size in STEM_BYTES
    ]
    return words, [words.hashes(), *stems]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix of lexicon and style features with one row per text."""
    return np.column_stack(
        [*_lexicon_features(texts, lexicon), *_style_features(texts)]
    )


def _lexicon_features(texts: pa.Array, lexicon: Lexicon) -> list[np.ndarray]:
    words, (hashes, *stems) = _extract_terms(texts)
    word_counts = np.diff(words.bounds)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)

    def compute_density(idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[idx], minlength=len(texts)) / np.maximum(
            word_counts, 1
        )

    def count_nearby(idx: np.ndarray, targets: np.ndarray, radius: int) -> np.ndarray:
        """Count the `targets` in the same text within `radius` words of each position in `idx`."""
        low = words.bounds[text_idx[idx]]
        high = words.bounds[text_idx[idx] + 1]
        return np.diff(
            np.searchsorted(
                targets,
                [np.maximum(idx - radius, low), np.minimum(idx + radius + 1, high)],
            ).T
        )[:, 0]

    word_evidence = lexicon.look_up(hashes)
    stem_evidence = np.max([lexicon.look_up(stem) for stem in stems], axis=0)
    abusive, pronouns = (
        np.flatnonzero(Lexicon.of(terms).look_up(hashes))
        for terms in (ABUSIVE_WORDS, SECOND_PERSON_WORDS)
    )
    learned_hits = [
        np.flatnonzero(evidence >= threshold)
        for evidence in (word_evidence, stem_evidence)
        for threshold in (MIN_EVIDENCE, STRONG_EVIDENCE, 2 * STRONG_EVIDENCE)
    ]
    hits = np.union1d(
        abusive,
        np.flatnonzero(np.maximum(word_evidence, stem_evidence) >= STRONG_EVIDENCE),
    )
    distinct_hits = hits[
        np.unique(hashes[hits] + text_idx[hits].view(np.uint64), return_index=True)[1]
    ]
    targeted_hits = hits[count_nearby(hits, pronouns, PROXIMITY_WINDOW_WORDS) > 0]
    max_window_hits = np.zeros(len(texts))
    np.maximum.at(
        max_window_hits, text_idx[hits], count_nearby(hits, hits, PEAK_WINDOW_WORDS)
    )
    densities = [
        compute_density(idx)
        for idx in (
            hits,
            distinct_hits,
            *learned_hits,
            abusive,
            pronouns,
            targeted_hits,
        )
    ]
    return [
        *densities,
        np.bincount(text_idx[distinct_hits], minlength=len(texts)),
        max_window_hits,
        word_counts,
    ]


def _style_features(texts: pa.Array) -> list[np.ndarray]:
    raw = as_bytes(texts)
    joined = b" ".join([b"", *raw, b""])
    sizes = np.array([len(text) + 1 for text in raw])
    letter, upper, punctuation, emphasis, leet = (
        np.frombuffer(joined.translate(t), bool) for t in _BYTE_CLASSES
    )
    values = np.frombuffer(joined, np.uint8)
    lag = slice(None, -2)
    current = slice(1, -1)
    lead = slice(2, None)
    upper_run = upper[lag] & upper[current] & upper[lead]
    obfuscated = letter[lag] & leet[current] & (letter[lead] | leet[lead])
    elongated = (
        letter[current]
        & (values[lag] == values[current])
        & (values[current] == values[lead])
    )
    emphasis_run = emphasis[current] & emphasis[lead]
    masks = (
        upper[current],
        upper_run,
        punctuation[current],
        emphasis[current],
        emphasis_run,
        obfuscated,
        elongated,
    )
    return [
        np.diff(np.searchsorted(np.flatnonzero(mask), sizes.cumsum()), prepend=0)
        / sizes
        for mask in masks
    ]


def _count_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count term occurrences by label and fold, counting each distinct word once per text."""
    words, terms = _extract_terms(rows["text"])
    text_idx = np.repeat(np.arange(len(rows)), np.diff(words.bounds))
    first_idx = np.unique(terms[0] + text_idx.view(np.uint64), return_index=True)[1]
    encoded = pc.dictionary_encode(
        np.concatenate([hashes[first_idx] for hashes in terms]).view(np.int64)
    )
    group_ids = rows["fold"].to_numpy() + NUM_FOLDS * rows["toxic"].to_numpy(
        zero_copy_only=False
    )
    num_terms = len(encoded.dictionary)
    flat_idx = (
        np.tile(group_ids[text_idx[first_idx]], len(terms)) * num_terms
        + encoded.indices.to_numpy()
    )
    counts = np.bincount(flat_idx, minlength=2 * NUM_FOLDS * num_terms).reshape(
        2 * NUM_FOLDS, num_terms
    )
    return pa.record_batch(
        [encoded.dictionary, *counts],
        ["term", *_count_column_names("clean"), *_count_column_names("toxic")],
    )


def _count_column_names(label: str, exclude_fold: int = NUM_FOLDS) -> list[str]:
    return [f"{label}_{fold}" for fold in range(NUM_FOLDS) if fold != exclude_fold]


def _learn_lexicons(examples: DataFrame, prior: float) -> list[Lexicon]:
    """Learn lexicons of terms significantly associated with toxicity: one excluding each fold, then one on all data."""
    columns = _count_column_names("clean") + _count_column_names("toxic")
    partial_counts = map_text_chunks(
        examples, _count_terms, ", ".join(f"{name} long" for name in ["term", *columns])
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in columns)
    )

    def out_of_fold_evidence(fold: int) -> Column:
        clean, toxic = (
            sum_of(map(F.col, _count_column_names(label, fold)))
            for label in ("clean", "toxic")
        )
        toxic_rate = F.try_divide(toxic, toxic + clean)
        evidence = toxic * F.log(toxic_rate / prior) + F.coalesce(
            clean * F.log((1 - toxic_rate) / (1 - prior)), F.lit(0.0)
        )
        return F.when(
            (toxic > 1) & (toxic_rate >= prior + MIN_PURITY * (1 - prior)), evidence
        ).otherwise(0.0)

    scored = counts.select(
        "term",
        *(
            out_of_fold_evidence(fold).alias(f"without_{fold}")
            for fold in range(NUM_FOLDS + 1)
        ),
    )
    max_evidence = F.greatest(*scored.columns[1:])
    top_terms = (
        scored.filter(max_evidence >= MIN_EVIDENCE)
        .orderBy(max_evidence.desc(), "term")
        .limit(MAX_LEXICON_TERMS)
    )
    terms, *evidence_by_fold = (
        column.to_numpy() for column in top_terms.toArrow().columns
    )
    return [Lexicon(terms.view(np.uint64), evidence) for evidence in evidence_by_fold]


def _build_training_set(
    examples: DataFrame, lexicons: Sequence[Lexicon], max_rows: int
) -> tuple[np.ndarray, ...]:
    """Collect the sample's features, labels and folds, in an order that does not depend on its partitioning."""

    def extract_features(rows: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for fold in distinct(rows["fold"].to_numpy()):
            fold_rows = rows.filter(pc.equal(rows["fold"], fold))
            label_and_fold = [
                fold_rows[name].to_numpy(zero_copy_only=False)
                for name in ("toxic", "fold")
            ]
            parts.append(
                np.column_stack(
                    [
                        compute_dense_features(fold_rows["text"], lexicons[fold]),
                        *label_and_fold,
                    ]
                )
            )
        values = np.concatenate(parts)
        return pa.record_batch(
            {"values": list_array(values.ravel(), [values.shape[1]] * len(values))}
        )

    # Limit again: the number of sampled ids is already capped, but many texts may share an id.
    vectors = (
        map_text_chunks(examples, extract_features, "values array<double>")
        .orderBy(F.xxhash64("values"))
        .limit(max_rows)
    )
    collected = vectors.toArrow()["values"]
    matrix = pc.list_flatten(collected).to_numpy().reshape(len(collected), -1)
    return matrix[:, :-2], matrix[:, -2], matrix[:, -1].astype(int)
