"""Score toxicity by k-nearest-neighbour voting over labelled examples, using TF-IDF cosine similarity.

Vectors cover the full vocabulary of the examples, and the search is exact. Terms are lowercase words and their
prefixes (stems), which match across inflections and compounds. Toxic and clean texts differ in only a few words,
so plain TF-IDF would retrieve neighbours by topic. Each term is therefore also weighted by its *relevance*, a
strictly positive score that increases with the evidence that the term discriminates between the labels.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.block_max import BlockMaxIndex, Matches
from holdfast.llm.chunks import (
    TokenizedTexts,
    map_chunks,
    chunk_ranges,
    to_list_array,
    to_struct_array,
    find_runs,
    shingle_hashes,
    split_words,
    limit_arrow_batch_size,
)
from holdfast.llm.frames import labelled_sample, text_or_empty
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.session import materialize, scratch_scope

STEM_LENGTHS = (4, 5, 6, 7, 8)
CALIBRATION_FOLDS = 5
# Weight of a stem relative to a whole word. Stems are down-weighted because unrelated words can share them.
STEM_WEIGHT = 0.5
# Cap on the occurrences of a term counted per near-duplicate family, so that a single text cannot dominate.
MIN_TERM_OCCURRENCES = 2
# Weight of a clean pseudo-neighbour, so that a few low-similarity toxic neighbours cannot dominate the vote.
VOTE_SMOOTHING = 0.5
# Initial log-odds coefficient for each column of `_build_calibration_features`.
_INITIAL_WEIGHTS = np.array([-4.0, 4.0, 2.0, 1.0])
# Weights are quantized to multiples of this step, so cosine sums are exact and order-independent.
_WEIGHT_STEP = 2.0**-24
_COUNTING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, term weighting and the number of voting `neighbours`.

    The sample is limited to `max_examples` labelled documents and `max_postings` total postings, which bounds
    the size of the index sent to every task. A term's relevance is halved when its G statistic against the label
    equals `evidence`, and halved again when its odds ratio between the two labels equals `odds_ratio`.
    """

    neighbours: int = 25
    max_examples: int = 20_000
    max_postings: int = 2_000_000
    evidence: float = 15.0
    odds_ratio: float = 10.0


class _Counts(NamedTuple):
    """A sparse document-term count matrix in COO format, sorted by row."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def of_rows(self, row_mask: np.ndarray) -> "_Counts":
        return _Counts(*[column[row_mask[self.row]] for column in self])

    def vectors(
        self, term_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = (1 + np.log(self.count)) * term_weights[self.term]
        weights /= np.sqrt(np.bincount(self.row, weights**2))[self.row]
        return (
            self.row,
            self.term,
            (np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP).astype(np.float32),
        )


class _Examples(NamedTuple):
    """Labelled examples, with clean examples sorted first. Near-duplicate candidates share a `family` (MinHash)."""

    id: np.ndarray
    label: np.ndarray
    family: np.ndarray
    words: np.ndarray
    counts: _Counts
    vocabulary: pa.Array


class ToxicityModel(NamedTuple):
    """A fitted k-NN model: per-term `relevance` and combined `weights`, the example index, and vote `calibration`."""

    vocabulary: pa.Array
    relevance: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the score, vote, relevant terms and nearest neighbours of each text. Texts must be non-null."""
        words = split_words(texts)
        counts, _ = _count_terms(words, self.vocabulary)
        hits = self.index.search(*counts.vectors(self.weights), self.neighbours)
        vote = _compute_votes(hits, self.labels, len(texts))
        is_relevant = self.relevance[counts.term] >= 0.5
        features = _build_calibration_features(
            vote, counts, self.relevance, np.bincount(words.row, minlength=len(texts))
        )
        nearest = to_struct_array(
            example=self.examples[hits.item],
            label=self.labels[hits.item],
            similarity=hits.score,
        )
        return to_struct_array(
            score=sigmoid((features * self.calibration).sum(axis=1)),
            vote=vote,
            terms=to_list_array(
                counts.row[is_relevant],
                self.vocabulary.take(counts.term[is_relevant]),
                len(texts),
            ),
            neighbours=to_list_array(hits.row, nearest, len(texts)),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    label: str = "toxic",
    text: str = "text",
    key: str = "doc_id",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents listed in `labels`, skipping null keys and labels.

    Document frequencies are computed over all documents. Near-duplicate candidates all remain in the index, but
    share a calibration fold and count only once towards a term's relevance.
    """
    examples = _collect_examples(
        labelled_sample(docs, labels, label, settings.max_examples, text, key),
        settings.max_postings,
    )
    return _fit_calibrated_model(
        examples,
        _compute_idf(docs.select(text_or_empty(text)), examples.vocabulary),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return one row per document with its `key`, `score`, `vote`, nearest `neighbours` and most relevant `terms`.

    Each neighbour (`example`, `label`, `similarity`) is weighted by its squared similarity. `score` is the probability
    of label 1, calibrated by cross-validation on the `vote` and the density and diversity of relevant terms.

    Scores depend only on the text, so duplicates get the same score. A null or empty text has no neighbours and gets
    the same low baseline score as any text without evidence. A model fitted without labels gives every text that score.
    Similarity ties are broken by label (clean first), then by text hash. Empty input produces empty output, and no
    other columns are read or returned.
    """
    neighbour_type = "struct<example: bigint, label: int, similarity: double>"
    schema = f"score double, vote double, terms array<string>, neighbours array<{neighbour_type}>"
    prediction = map_chunks(
        model.judge, schema, text_or_empty(text), limit=_COUNTING_BATCH_BYTES
    )
    return docs.select(key, prediction.alias("judged")).select(key, "judged.*")


@scratch_scope()
def _collect_examples(sample: DataFrame, max_postings: int) -> _Examples:
    """Collect examples to the driver, selecting them in sampling order up to a total of `max_postings` postings."""
    posting_count = map_chunks(_count_postings, "bigint", "content")
    candidates = materialize(
        sample.withColumns({"draw": F.xxhash64("id"), "postings": posting_count})
    )
    sizes = np.array(
        sorted(candidates.select("draw", "postings").collect()), np.int64
    ).reshape(-1, 2)
    excluded_hashes = sizes[np.cumsum(sizes[:, 1]) > max_postings, 0]
    selected = (
        candidates.where(F.col("draw") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else candidates
    )
    schema = (
        "family bigint, words bigint, terms array<struct<term: string, count: int>>"
    )
    with_features = selected.withColumn(
        "found", map_chunks(_extract_text_features, schema, "content")
    )
    table = with_features.select("id", "label", "draw", "found.*").toArrow()
    return _unpack_examples(
        table.sort_by([(name, "ascending") for name in ("label", "family", "draw")])
    )


def _unpack_examples(table: pa.Table) -> _Examples:
    term_lists = table["terms"].combine_chunks()
    terms = term_lists.flatten().field("term").dictionary_encode()
    columns = (
        pc.list_parent_indices(term_lists).cast(pa.int32()),
        terms.indices,
        term_lists.flatten().field("count"),
    )
    fields = [table[name].to_numpy() for name in ("id", "label", "family", "words")]
    return _Examples(*fields, _Counts(*map(np.asarray, columns)), terms.dictionary)


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF from per-partition document frequencies. A sentinel term holds the total document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for rows in chunk_ranges(batch[0], limit=_COUNTING_BATCH_BYTES):
                np.add.at(
                    doc_freq,
                    _count_terms(split_words(batch[0][rows]), vocabulary)[0].term,
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "documents": doc_freq[doc_freq > 0]}
        )

    limit_arrow_batch_size(texts.sparkSession)
    totals = (
        texts.mapInArrow(count_doc_frequencies, "term bigint, documents bigint")
        .groupBy("term")
        .sum("documents")
        .toArrow()
    )
    doc_freq = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary) + 1
    )
    return np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1])) + 1


def _fit_calibrated_model(
    examples: _Examples, idf: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the model with Platt scaling on out-of-fold votes, refitting term relevance and the index for each fold."""
    base_weights = idf * np.where(
        pc.ends_with(examples.vocabulary, "*"), STEM_WEIGHT, 1
    )
    labels = examples.label
    all_rows = np.ones(len(examples.id), bool)

    def fit_index(train_mask: np.ndarray) -> tuple[np.ndarray, BlockMaxIndex]:
        counts = examples.counts.of_rows(train_mask)
        relevance = _compute_relevance(
            _count_terms_by_label(counts, examples), settings
        )
        return relevance, BlockMaxIndex(
            *counts.vectors(base_weights * relevance), len(base_weights)
        )

    def compute_fold_features(holdout_mask: np.ndarray) -> np.ndarray:
        (relevance, index), counts = fit_index(~holdout_mask), examples.counts.of_rows(
            holdout_mask
        )
        vote = _compute_votes(
            index.search(
                *counts.vectors(base_weights * relevance), settings.neighbours
            ),
            labels,
            len(labels),
        )
        return (
            _build_calibration_features(vote, counts, relevance, examples.words)
            * holdout_mask[:, None]
        )

    features = sum(
        compute_fold_features(examples.family % CALIBRATION_FOLDS == fold)
        for fold in range(CALIBRATION_FOLDS)
    )
    calibration = fit_logistic(
        features, labels, all_rows.astype(float), _INITIAL_WEIGHTS, strength=0.5
    )
    relevance, index = fit_index(all_rows)
    weights = base_weights * relevance
    return ToxicityModel(
        examples.vocabulary,
        relevance,
        weights,
        index,
        examples.id,
        labels,
        settings.neighbours,
        calibration,
    )


def _count_terms_by_label(counts: _Counts, examples: _Examples) -> np.ndarray:
    """Count term occurrences by label. Each near-duplicate family contributes the capped maximum over its members."""
    group = 2 * np.unique(examples.family, return_inverse=True)[1] + examples.label
    term_freq = np.zeros((2, len(examples.vocabulary)))
    for min_count in range(1, MIN_TERM_OCCURRENCES + 1):
        meets_min_count = counts.count >= min_count
        pairs = np.sort(
            group[counts.row[meets_min_count]] << 32 | counts.term[meets_min_count]
        )
        pairs = pairs[find_runs(pairs)[0]]
        term_freq += np.bincount(
            (pairs >> 32 & 1) * term_freq.shape[1] + pairs.astype(np.int32),
            None,
            term_freq.size,
        ).reshape(2, -1)
    return term_freq


def _compute_relevance(term_freq: np.ndarray, settings: ToxicitySettings) -> np.ndarray:
    """Score terms by their share of each label's total occurrences, since long texts contain many terms by chance."""

    def entropy(counts: np.ndarray) -> np.ndarray:
        total_xlogx, cell_xlogx = (
            x * np.log(np.maximum(x, 1)) for x in (counts.sum(axis=0), counts)
        )
        return total_xlogx - cell_xlogx.sum(axis=0)

    totals = term_freq.sum(axis=1, keepdims=True)
    g_statistic = 2 * (
        entropy(totals) - entropy(term_freq) - entropy(totals - term_freq)
    )
    clean_log_odds, toxic_log_odds = np.log(
        (term_freq + 0.5) / (totals - term_freq + 0.5)
    )
    log_odds_margin = np.abs(toxic_log_odds - clean_log_odds) - np.log(
        settings.odds_ratio
    )
    return sigmoid((g_statistic - settings.evidence) / 2) * sigmoid(2 * log_odds_margin)


def _build_calibration_features(
    vote: np.ndarray, counts: _Counts, relevance: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the feature matrix: intercept, vote, and the vote scaled by the density and diversity of relevant terms.

    Cosine similarity ignores magnitude, so a long text with one such term gets the same vote as a text with many.
    """
    weights = relevance[counts.term] ** 2
    per_hundred_words = (
        100
        * np.bincount(counts.row, counts.count * weights, len(vote))
        / np.maximum(n_words, 50)
    )
    diversity = np.bincount(counts.row, weights, len(vote))
    return np.column_stack(
        [
            np.ones(len(vote)),
            vote,
            vote * np.log1p(per_hundred_words),
            vote * np.log1p(diversity),
        ]
    )


def _compute_votes(hits: Matches, labels: np.ndarray, n_rows: int) -> np.ndarray:
    toxic_weight, total_weight = (
        np.bincount(hits.row, votes * hits.score**2, n_rows)
        for votes in (labels[hits.item], 1)
    )
    return toxic_weight / (total_weight + VOTE_SMOOTHING)


def _count_terms(
    words: TokenizedTexts, vocabulary: pa.Array | None
) -> tuple[_Counts, pa.Array]:
    """Count each text's terms by `vocabulary` index. If `vocabulary` is None, build it from the texts."""
    # Most words are alphanumeric after trimming and can skip the much slower regex split.
    trimmed = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation).cast(
        pa.string()
    )
    is_alnum = np.array(pc.utf8_is_alnum(trimmed), bool)
    parts = pc.split_pattern_regex(trimmed.filter(~is_alnum), r"[^\p{L}\p{M}\p{N}]+")
    tokens = pa.concat_arrays([trimmed.filter(is_alnum), parts.flatten()])
    word_ids = np.concatenate(
        [
            np.flatnonzero(is_alnum),
            np.flatnonzero(~is_alnum)[pc.list_parent_indices(parts).to_numpy()],
        ]
    )
    non_empty, *stem_masks = (
        pc.utf8_length(tokens).to_numpy() > np.array([0, *STEM_LENGTHS])[:, None]
    )
    stems = [
        pc.utf8_replace_slice(tokens.filter(mask), size, 2**31, "*")
        for size, mask in zip(STEM_LENGTHS, stem_masks)
    ]
    terms, word_ids = pa.concat_arrays([tokens.filter(non_empty), *stems]), np.hstack(
        [word_ids[mask] for mask in (non_empty, *stem_masks)]
    )
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    word_ids, term_ids = word_ids[term_ids >= 0], term_ids[term_ids >= 0]

    # Pack each (row, term) pair into the smallest integer type that fits, for a faster sort.
    pair_type = np.min_scalar_type(
        (int(words.row.max(initial=0)) + 1) * (n_terms := max(len(vocabulary), 1))
    ).type
    term_ids = to_list_array(
        word_ids,
        term_ids[np.argsort(word_ids, kind="stable")].astype(pair_type),
        len(words.vocabulary),
    )
    term_ids = term_ids.take(words.code)
    pairs = (
        np.repeat(
            words.row.astype(pair_type) * pair_type(n_terms), term_ids.value_lengths()
        )
        + term_ids.flatten().to_numpy()
    )
    pairs.sort()
    run_starts, count = find_runs(pairs)
    columns = *np.divmod(pairs[run_starts], pair_type(n_terms)), count
    return _Counts(*[column.astype(np.int32) for column in columns]), vocabulary


def _count_postings(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.bincount(_count_terms(split_words(texts), None)[0].row, minlength=len(texts))
    )


def _extract_text_features(texts: pa.Array) -> pa.Array:
    words, (row, shingles) = split_words(texts), shingle_hashes(texts, 3)
    counts, vocabulary = _count_terms(words, None)
    return to_struct_array(
        family=np.minimum.reduceat(shingles, find_runs(row)[0]).view(np.int64),
        words=np.bincount(words.row, minlength=len(texts)),
        terms=to_list_array(
            counts.row,
            to_struct_array(term=vocabulary.take(counts.term), count=counts.count),
            len(texts),
        ),
    )
