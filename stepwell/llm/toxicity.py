"""Toxicity classifier based on an SVM with a Nystroem-approximated subsequence kernel.

Training uses multiple-instance learning (Andrews et al., 2002): a labeled sentence is as toxic as its highest-scoring
word. For document-level labels, every sentence of a clean document is treated as clean, and the toxic sentences of a
toxic document are identified by the words that discriminate between the classes. Word margins are aggregated into a
soft insult count, which logistic regression combines with the text length.

Obfuscation is handled in three ways. A word containing punctuation or digits is tokenized both with those characters
removed and split on them. Runs of single letters are merged, as are adjacent tokens that spell a known insult. The
kernel tolerates inserted and repeated letters, and the training data is augmented with such variants.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.arrays import (
    Words,
    to_python_list,
    bounds_of,
    gather_and_concat,
    spread,
    batched_text_udf,
)
from stepwell.llm.frames import (
    sample_per_label,
    text_of,
    with_struct_fields,
    with_sampling_columns,
)
from stepwell.llm.string_kernel import LandmarkKernel, ObfuscationMatcher

# Longer words are split into sliding windows of this length with 50% overlap.
MAX_WORD_LENGTH = 32

_SENTENCE_END = re.compile(r"(?<=[^\s.]{2}[.!?])\s+|\n")
_STEM_LENGTHS = range(4, 10)
_TRAINING_ROUNDS = 3
_PIECE_LENGTHS = (2, 3, 4)
_RIDGE_PENALTIES = np.array([0.02, 0.05, 5.0])


@dataclass(frozen=True, eq=False)
class WordClassifier:
    """Word-level SVM decision function: a weighted sum of the subsequence and obfuscation kernel terms."""

    landmarks: LandmarkKernel
    weights: np.ndarray
    spellings: ObfuscationMatcher
    spelling_weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        obfuscation_scores = self.spellings.project(words, self.spelling_weights)
        return (
            self.landmarks.project(words, self.weights) + obfuscation_scores + self.bias
        )

    def with_gaps_closed(self, words: Words) -> Words:
        """Append known insults that are split across adjacent tokens.

        At least one of the tokens must be unusual, and a match may skip at most one letter.
        """
        is_unusual = np.concatenate(
            [self.spellings.are_unusual(batch) for batch in words.in_lists()]
        )
        positions = np.flatnonzero(is_unusual[words.numbers])
        text_ids = []
        insults = []
        lengths = pc.utf8_length(words.distinct).to_numpy()
        max_length = max(map(len, self.spellings.insults)) + 1
        for ngram_size in _PIECE_LENGTHS:
            start_counts = np.minimum(np.diff(positions, prepend=-1), ngram_size)
            starts = spread(positions + 1 - start_counts, start_counts)
            starts = starts[
                starts + ngram_size
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            starts = starts[
                sum(lengths[words.numbers[starts + i]] for i in range(ngram_size))
                <= max_length
            ]
            word_ids = words.numbers[starts[:, None] + np.arange(ngram_size)].ravel()
            ngrams = gather_and_concat(
                words.distinct, word_ids, ngram_size * np.arange(len(starts) + 1)
            )
            for ngram_idx, insult_idx, num_skipped in self.spellings.occurrences(
                to_python_list(ngrams)
            ):
                if num_skipped <= 1:
                    text_ids.append(
                        np.searchsorted(words.bounds, starts[ngram_idx], "right") - 1
                    )
                    insults.append(self.spellings.insults[insult_idx])
        return _append_words(
            words, np.array(text_ids, np.int64), pa.array(insults, pa.string())
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits other than the sample size. None disables a limit at the cost of slower fitting or scoring.

    Attributes:
        landmarks: Maximum number of landmark words.
        max_words: Per-round limit on each group of training words: the most frequent insults, regular clean words,
            and hard negatives (the clean words that scored highest in the previous round).
        max_skipped: Maximum number of characters a three-character subsequence may skip and still count in the kernel.
    """

    landmarks: int = 384
    max_words: int | None = 2000
    max_skipped: int | None = 2


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted toxicity model.

    `midpoint` is the margin at which a word's insult score is 0.5. `coefficients` map count features to log odds.
    """

    coefficients: np.ndarray
    machine: WordClassifier | None = None
    midpoint: float = 0.0

    def score(self, df: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, and `worst_word`, its highest-scoring word.

        Words are deduplicated within each text, and ties for `worst_word` are broken by ascending sort order. A text
        that is null, empty or has no letters gets a score of 0 and a null `worst_word`.

        Texts are never truncated. Every row is scored, including duplicates and rows with nulls in other columns, and
        empty input produces empty output. Existing `score` and `worst_word` columns are overwritten.
        """
        score_udf = batched_text_udf(
            "score double, worst_word string", lambda: self._score
        )
        return with_struct_fields(df, score_udf(text_of(text_col)))

    def _score(self, texts: pa.Array) -> Iterator[list]:
        words = normalize_words(texts)
        margins = np.full(len(words.distinct), -1.0)
        if self.machine:
            words = self.machine.with_gaps_closed(words)
            margins = np.concatenate(
                [self.machine.margins(batch) for batch in words.in_lists()]
            )
        margin_table = pa.table({"margin": margins, "word": words.distinct})
        order = pc.sort_indices(
            margin_table, [("margin", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(order)
        insult_scores = _margins_to_insult_scores(margins[order], self.midpoint)
        for word_ids, offsets in words.parts():
            text_ids, word_ranks = _distinct_pairs(_owners(offsets), ranks[word_ids])
            features = _build_count_features(
                text_ids, insult_scores[word_ranks], len(offsets) - 1
            )
            is_empty = np.diff(offsets) == 0
            first_indices = pa.array(
                np.searchsorted(text_ids, np.arange(len(offsets) - 1)), mask=is_empty
            )
            worst_words = words.distinct.take(
                pa.array(order[word_ranks]).take(first_indices)
            )
            yield [
                np.where(is_empty, 0, _sigmoid(features @ self.coefficients)),
                worst_words,
            ]


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    *,
    training: TrainingConfig = TrainingConfig(),
    sample_bytes: int = 3_000_000,
    id_col: str = "doc_id",
    label_col: str = "toxic",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on sentences or documents labeled 1 (toxic) or 0 (clean).

    Labels are read from `docs_df`, or from `labels_df` joined on `id_col`. A sample of whole texts, capped at
    `sample_bytes` per label, is collected to the driver. Rows without a label or text are ignored, and duplicates
    count once. Unless both classes contain words, the result is a constant model: every text with at least one word
    scores the fraction of toxic rows, or nearly 0 if the input is empty.
    """
    text = text_of(text_col).alias("text")
    label = (F.col(label_col).cast("int") != 0).alias("label")
    if labels_df is None:
        examples_df = with_sampling_columns(docs_df.select(label, text))
    else:
        join_key = F.col(id_col).alias("id")
        examples_df = with_sampling_columns(docs_df.select(join_key, text)).join(
            labels_df.select(join_key, label).distinct(), "id"
        )
    label_counts = dict(
        examples_df.filter("label IS NOT NULL").groupBy("label").count().collect()
    )
    prevalence = label_counts.get(True, 0) / max(sum(label_counts.values()), 1)
    return _fit_examples(
        sorted(sample_per_label(examples_df, sample_bytes, max_labels=2).collect()),
        prevalence,
        training,
    )


def _fit_examples(
    examples: Sequence[tuple[bool, str]], prevalence: float, training: TrainingConfig
) -> ToxicityModel:
    """Alternate between selecting each sentence's highest-scoring word and retraining the SVM on those words."""
    sample = _TrainingSample(examples, prevalence)
    if len(np.unique(sample.toxic[sample.text_of_use])) < 2:
        return ToxicityModel(
            np.array([np.log((prevalence + 1e-9) / (1 - prevalence + 1e-9)), 0, 0])
        )

    rng = np.random.default_rng(0)
    margins = sample.suspicion()
    hard_negatives = np.zeros(0, np.int64)
    for _ in range(_TRAINING_ROUNDS):
        witness_counts = sample.witnesses(margins)
        hard_negatives = np.union1d(
            hard_negatives,
            _top_k_indices(
                np.where(sample.clean_uses > 0, margins, -np.inf), training.max_words
            ),
        )
        classifier = _train_word_classifier(
            sample,
            witness_counts,
            hard_negatives[np.argsort(-margins[hard_negatives], kind="stable")],
            training,
            rng,
        )
        margins = classifier.margins(sample.words)
    return _calibrate(classifier, margins, sample)


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase, letters-only words, merging runs of single letters and splitting long words.

    If a word contains punctuation or digits between letters, its parts are also appended to the end of the text.
    """
    raw_words = Words.of(texts)
    lowercased = pc.utf8_lower(raw_words.distinct)
    letters_only = pc.replace_substring_regex(lowercased, r"\PL+", "")
    lengths = pc.utf8_length(letters_only).to_numpy()
    word_ids = []
    word_counts = []
    merged_words = []
    next_id = len(letters_only)
    for token_ids, offsets in raw_words.parts():
        text_ids = _owners(offsets)[lengths[token_ids] > 0]
        token_ids = token_ids[lengths[token_ids] > 0]
        is_single = lengths[token_ids] == 1
        starts = np.flatnonzero(
            ~(is_single & np.roll(is_single, 1)) | (np.diff(text_ids, prepend=-1) != 0)
        )
        run_lengths = np.diff(starts, append=len(token_ids))
        batch_word_ids = token_ids[starts]
        runs = np.flatnonzero(run_lengths > 1)
        merged_words.append(
            gather_and_concat(
                letters_only,
                token_ids[spread(starts[runs], run_lengths[runs])],
                bounds_of(run_lengths[runs]),
            )
        )
        batch_word_ids[runs], next_id = next_id + np.arange(len(runs)), next_id + len(
            runs
        )
        word_ids.append(batch_word_ids)
        word_counts.append(np.bincount(text_ids[starts], minlength=len(offsets) - 1))
    encoded = pa.concat_arrays([letters_only, *merged_words]).dictionary_encode()
    word_ids = encoded.indices.to_numpy()[np.concatenate(word_ids)]
    words = Words(encoded.dictionary, word_ids, bounds_of(np.concatenate(word_counts)))

    has_separator = pc.match_substring_regex(lowercased, r"\pL\PL+\pL").to_numpy(
        zero_copy_only=False
    )
    split_positions = np.flatnonzero(has_separator[raw_words.numbers])
    parts = pc.split_pattern_regex(
        lowercased.take(raw_words.numbers[split_positions]), r"\PL+"
    )
    text_ids = np.repeat(
        np.searchsorted(raw_words.bounds, split_positions, "right") - 1,
        parts.value_lengths(),
    )
    is_multichar = pc.utf8_length(parts.flatten()).to_numpy() > 1
    return _split_long_words(
        _append_words(
            words, text_ids[is_multichar], parts.flatten().filter(is_multichar)
        )
    )


def _append_words(words: Words, text_ids: np.ndarray, new_words: pa.Array) -> Words:
    """Append each of `new_words` to the text given by the corresponding entry of `text_ids`."""
    if not len(new_words):
        return words
    encoded = pa.concat_arrays([words.distinct, new_words]).dictionary_encode()
    order = np.argsort(text_ids, kind="stable")
    text_ids = text_ids[order]
    word_ids = encoded.indices.to_numpy()[len(words.distinct) :][order]
    offsets = words.bounds + np.searchsorted(text_ids, np.arange(len(words.bounds)))
    return Words(
        encoded.dictionary,
        np.insert(words.numbers, words.bounds[text_ids + 1], word_ids),
        offsets,
    )


def _split_long_words(words: Words) -> Words:
    """Replace long words with overlapping windows, and drop the unreferenced empty string from the vocabulary."""
    stride = MAX_WORD_LENGTH // 2
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_short = (lengths > 0) & (lengths <= MAX_WORD_LENGTH)
    long_ids = np.flatnonzero(lengths > MAX_WORD_LENGTH)
    windows = [
        [
            word[start : start + MAX_WORD_LENGTH]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in words.distinct.take(long_ids).to_pylist()
    ]
    first_ids = bounds_of(is_short)[:-1].astype(np.int32)
    window_counts = np.ones(len(lengths), np.int32)
    window_counts[long_ids] = list(map(len, windows))
    first_ids[long_ids] = (
        np.count_nonzero(is_short) + bounds_of(window_counts[long_ids])[:-1]
    )
    positions = np.flatnonzero((window_counts > 1)[words.numbers])
    extra_counts = window_counts[words.numbers[positions]] - 1
    word_ids = first_ids[words.numbers]
    word_ids = np.insert(
        word_ids,
        np.repeat(positions + 1, extra_counts),
        spread(word_ids[positions] + 1, extra_counts),
    )
    vocab_chunks = [
        words.distinct.filter(is_short),
        pa.array([part for parts in windows for part in parts], pa.string()),
    ]
    offsets = (
        words.bounds + bounds_of(extra_counts)[np.searchsorted(positions, words.bounds)]
    )
    encoded = pa.concat_arrays(vocab_chunks).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy()[word_ids], offsets)


class _TrainingSample:
    """Labeled texts indexed by word occurrence. Each "use" is a distinct (sentence, word) pair."""

    def __init__(self, examples: Sequence[tuple[bool, str]], prevalence: float) -> None:
        self.toxic = np.array([label for label, _ in examples], bool)
        # The classes are sampled at different rates, so reweight clean examples to restore the true class balance.
        self.clean_weight = (
            (1 - prevalence)
            * self.toxic.sum()
            / max(prevalence * (~self.toxic).sum(), 1e-9)
        )
        sentences = [_SENTENCE_END.split(text) for _, text in examples]
        words = normalize_words(
            pa.array([sentence for text in sentences for sentence in text] or [""])
        )
        self.words = words.distinct.to_pylist()
        self.sentence_of_use, self.word_of_use = _distinct_pairs(
            _owners(words.bounds), words.numbers
        )
        self.text_of_use = _owners(bounds_of(list(map(len, sentences))))[
            self.sentence_of_use
        ]
        self.texts, self.text_words = _distinct_pairs(
            self.text_of_use, self.word_of_use
        )
        self.clean_uses, self.toxic_uses = (
            np.bincount(
                self.text_words[self.toxic[self.texts] == label],
                minlength=len(self.words),
            )
            for label in (False, True)
        )

    def suspicion(self) -> np.ndarray:
        """Return each word's initial margin, positive if one of its prefixes is overrepresented in toxic texts."""
        terminated_words = pa.array([f"{word} " for word in self.words])
        null_odds = 2 * self.toxic_uses.sum() / self.clean_uses.sum()
        p_null = null_odds / (1 + null_odds)
        p_alt = 10 * null_odds / (1 + 10 * null_odds)
        max_log_ratio = np.full(len(self.words), -np.inf)
        for length in _STEM_LENGTHS:
            stem_ids = (
                pc.utf8_slice_codeunits(terminated_words, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            n_toxic, n_clean = (
                np.bincount(stem_ids, counts)[stem_ids]
                for counts in (self.toxic_uses, self.clean_uses)
            )
            # Log-likelihood ratio of the stem having 20x rather than 2x the baseline odds of being in a toxic text.
            log_ratio = n_toxic * np.log(p_alt / p_null) + n_clean * np.log(
                (1 - p_alt) / (1 - p_null)
            )
            max_log_ratio = np.maximum(max_log_ratio, log_ratio)
        return max_log_ratio - np.log(len(self.words)) / 2

    def witnesses(self, margins: np.ndarray) -> np.ndarray:
        """Count, per word, the toxic texts in which it is the witness (highest-scoring word) of a toxic sentence.

        Within a toxic text, a sentence is toxic if it contains the text's highest-scoring word or any positive margin.
        """
        occurrences = np.flatnonzero(self.toxic[self.text_of_use])
        occurrences = occurrences[
            np.argsort(-margins[self.word_of_use[occurrences]], kind="stable")
        ]
        top_per_sentence, top_per_text = (
            occurrences[np.unique(group_ids[occurrences], return_index=True)[1]]
            for group_ids in (self.sentence_of_use, self.text_of_use)
        )
        selected = np.union1d(
            top_per_sentence[margins[self.word_of_use[top_per_sentence]] > 0],
            top_per_text,
        )
        _, word_ids = _distinct_pairs(
            self.text_of_use[selected], self.word_of_use[selected]
        )
        return np.bincount(word_ids, minlength=len(self.words))


def _train_word_classifier(
    sample: _TrainingSample,
    witness_counts: np.ndarray,
    hard_negatives: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> WordClassifier:
    """Train an SVM to separate the witnesses of toxic sentences from hard negatives and common clean words."""
    insult_ids = _top_k_indices(
        np.where(witness_counts > 0, witness_counts, -np.inf), training.max_words
    )
    negative_ids = clean_ids = np.flatnonzero(sample.clean_uses)
    if training.max_words is not None:
        frequent_ids = clean_ids[
            _top_k_indices(sample.clean_uses[clean_ids], training.max_words // 4)
        ]
        negative_ids = np.union1d(
            frequent_ids,
            rng.choice(clean_ids, training.max_words - training.max_words // 4),
        )
    top_insult_ids = insult_ids[: -(-3 * training.landmarks // 4)].tolist()
    landmark_ids = list(dict.fromkeys([*top_insult_ids, *hard_negatives.tolist()]))[
        : training.landmarks
    ]
    kernel = LandmarkKernel(
        [sample.words[word_id] for word_id in landmark_ids], training.max_skipped
    )
    matcher = ObfuscationMatcher(
        [sample.words[word_id] for word_id in top_insult_ids],
        sample.words,
        sample.clean_uses,
    )

    example_weights: Counter[tuple[str, int]] = Counter()
    for word_id in np.union1d(hard_negatives, negative_ids).tolist():
        example_weights[sample.words[word_id], -1] += (
            sample.clean_uses[word_id] * sample.clean_weight
        )
    for word_id in insult_ids.tolist():
        word = sample.words[word_id]
        weight = witness_counts[word_id]
        example_weights[word, 1] += weight
        for pos in range(1, len(word)):
            example_weights[
                word[:pos] + chr(ord("a") + rng.integers(26)) + word[pos:], 1
            ] += (0.5 * weight / len(word))
    for word_id in top_insult_ids:
        for variant in _generate_obfuscations(sample.words[word_id], rng):
            example_weights[variant, 1] += 0.1 * witness_counts[word_id]
    words, labels = zip(*example_weights)
    features = np.hstack([kernel.features(words), matcher.features(words)])
    solution = _solve(
        features, np.array(labels), 2 * np.array(list(example_weights.values()))
    )
    kernel_weights, matcher_weights, (bias,) = np.split(
        solution, [-len(top_insult_ids) - 1, -1]
    )
    return WordClassifier(
        kernel, kernel.whitening @ kernel_weights, matcher, matcher_weights, bias
    )


def _generate_obfuscations(word: str, rng: np.random.Generator) -> list[str]:
    """Return variants of `word` with random letters inserted, a letter repeated, and random letters interleaved."""
    noise = "".join(chr(ord("a") + code) for code in rng.integers(26, size=len(word)))
    middle = len(word) // 2
    interleaved = "".join(letter + extra for letter, extra in zip(word, noise))
    variants = [
        word[:middle] + inserted + word[middle:]
        for inserted in (noise[:4], word[middle] * 5)
    ]
    return [
        variant
        for variant in (*variants, interleaved)
        if len(variant) <= MAX_WORD_LENGTH
    ]


def _solve(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by primal Newton's method. Return the weights followed by the bias."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ weights < 1
        support = signed_features[is_support] * np.sqrt(costs[is_support, None])
        target = np.linalg.solve(
            np.eye(len(weights)) + support.T @ support,
            costs[is_support] @ signed_features[is_support],
        )
        candidate = min(
            (weights + (target - weights) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(candidate) >= objective(weights) * (1 - 1e-4):
            return min(candidate, weights, key=objective)
        weights = candidate


def _calibrate(
    classifier: WordClassifier, margins: np.ndarray, sample: _TrainingSample
) -> ToxicityModel:
    """Fit a ridge logistic regression on the per-text count features, selecting the midpoint with the lowest loss."""

    def fit_logistic(midpoint: float) -> tuple[float, float, np.ndarray]:
        features = _build_count_features(
            sample.texts,
            _margins_to_insult_scores(margins, midpoint)[sample.text_words],
            len(sample.toxic),
        )
        weights = np.where(sample.toxic, 1, sample.clean_weight)
        coefficients = np.zeros(len(_RIDGE_PENALTIES))
        for _ in range(30):
            probs = _sigmoid(features @ coefficients)
            gradient = (
                features.T @ (weights * (probs - sample.toxic))
                + _RIDGE_PENALTIES * coefficients
            )
            hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
                _RIDGE_PENALTIES
            )
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step / max(1, np.abs(step).max() / 2)
        losses = np.logaddexp(
            0, np.where(sample.toxic, -1, 1) * (features @ coefficients)
        )
        return (
            weights @ losses + _RIDGE_PENALTIES @ coefficients**2 / 2,
            midpoint,
            coefficients,
        )

    _, midpoint, coefficients = min(map(fit_logistic, (-0.2, -0.1, 0.0, 0.1)))
    return ToxicityModel(coefficients, classifier, midpoint)


def _margins_to_insult_scores(margins: np.ndarray, midpoint: float) -> np.ndarray:
    return np.clip(0.5 + 1.5 * (margins - midpoint), 0, 1)


def _build_count_features(
    text_ids: np.ndarray, insult_scores: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return per-text features: an intercept, log1p of the total insult score, and log1p of the distinct word count."""
    log_totals = [
        np.log1p(np.bincount(text_ids, weights, num_texts))
        for weights in (insult_scores, None)
    ]
    return np.column_stack([np.ones(num_texts), *log_totals])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _owners(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(group_ids << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _top_k_indices(values: np.ndarray, k: int | None) -> np.ndarray:
    """Return the indices of the `k` largest finite values in descending order, or of all of them if `k` is None."""
    indices = np.argsort(-values, kind="stable")[:k]
    return indices[np.isfinite(values[indices])]
