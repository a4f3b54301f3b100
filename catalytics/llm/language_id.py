"""Word-level language identification with support for code-switching.

The tagger is trained on a bounded sample of labelled documents. Each document has a single label,
so word spans are spliced into synthetic code-switched sentences to learn the transitions. Inference
tags every word of every text within its input partition and needs no shuffle.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalytics.llm.arrays import chunk_by_size, concat_ranges
from catalytics.llm.corpus import text_or_empty
from catalytics.llm.crf import WordTagger

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SPANS_TYPE = "array<struct<lang: string, first_word: long, n_words: long>>"
_PREDICTION_SCHEMA = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"

# Limit on how much a task tags at once, measured as text bytes times number of languages.
_MAX_WORK_PER_CHUNK = 8 << 20
_MAX_TRAINING_WORD_LENGTH = 64
_LONGEST_RUN = 24
_RUNS_PER_SENTENCE = 4
_SENTENCES_PER_STEP = 128


@dataclass(frozen=True)
class TrainingSettings:
    """Limits on the training sample size and the number of training steps.

    Up to ``max_documents`` are sampled round-robin across languages. Each contributes one window of
    words at a random offset, sized so that the whole sample has at most ``max_words``.
    """

    max_documents: int = 4000
    max_documents_per_language: int = 1000
    max_words: int = 400_000
    lexicon_words: int = 500
    steps: int = 60
    seed: int = 42


def train_tagger(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> WordTagger:
    """Train a tagger on ``text`` and ``lang``, using ``doc_id`` only for deterministic sampling.

    Rows with a null ``lang`` or no letters in the text are ignored, and duplicate rows count once.
    If no rows remain, the returned tagger has no languages.
    """
    sample = _sample_training_data(labelled_docs, settings).toArrow().sort_by("draw")
    sample = sample.filter(pc.greater(pc.list_value_length(sample["words"]), 0))
    languages = sorted(set(sample["lang"].to_pylist()))
    words_by_language = [
        pc.list_flatten(
            sample["words"].filter(pc.equal(sample["lang"], language))
        ).combine_chunks()
        for language in languages
    ]
    lexicons = [
        _get_frequent_words(words, settings.lexicon_words)
        for words in words_by_language
    ]
    return WordTagger.fit(
        languages,
        lexicons,
        (
            _generate_mixed_sentences(words_by_language, settings)
            if words_by_language
            else ()
        ),
    )


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the monolingual ``spans`` for each row.

    Only words containing a letter are tagged. The prediction is the language with the highest
    expected fraction of words, and the score is that fraction; ties are broken by language name.
    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if
    the tagger has no languages. Rows are classified independently and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_predict_partition, tagger), _PREDICTION_SCHEMA)


def extract_words(texts: pa.Array) -> pa.ListArray:
    """Return each text's words that contain a letter, lowercased and trimmed of punctuation."""
    tokens = pc.utf8_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    has_letter = np.asarray(
        pc.match_substring_regex(words.dictionary, _LETTER_PATTERN), bool
    )[word_ids]
    normalized = pc.utf8_trim(pc.utf8_lower(words.dictionary), string.punctuation)
    offsets = np.append(0, np.cumsum(has_letter))[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets, normalized.take(word_ids[has_letter]).cast(pa.string())
    )


def _sample_training_data(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return one window of ``words`` per sampled document. Only sampled text is shuffled."""
    eligible_docs = (
        labelled_docs.select(
            "lang", "text", F.xxhash64(F.lit(settings.seed), "doc_id", "lang", "text")
        )
        .toDF("lang", "text", "draw")
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    )
    # Keep the minimum hash per language and bucket, so sampling needs only a small aggregation.
    bucket = F.pmod("draw", F.lit(settings.max_documents_per_language))
    rank_in_language = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = (
        eligible_docs.groupBy("lang", bucket)
        .agg(F.min("draw").alias("draw"))
        .select("draw", rank_in_language.alias("turn"))
        .orderBy("turn", "draw")
        .limit(min(settings.max_documents, settings.max_words))
        .select("draw")
        .toArrow()
    )
    extract_windows = partial(
        _extract_word_windows, settings.max_words // max(len(sampled_hashes), 1)
    )
    return (
        eligible_docs.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(sampled_hashes)),
            "draw",
            "left_semi",
        )
        .mapInArrow(extract_windows, "draw long, lang string, words array<string>")
        .distinct()
    )


def _extract_word_windows(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _MAX_WORK_PER_CHUNK
        ):
            hashes = batch["draw"][chunk]
            words = extract_words(batch["text"][chunk])
            lengths = words.value_lengths().to_numpy()
            window_sizes = np.minimum(lengths, most)
            starts = words.offsets.to_numpy()[:-1] + hashes.to_numpy() % (
                lengths - window_sizes + 1
            )
            sampled_words = words.flatten().take(concat_ranges(starts, window_sizes))
            sampled_words = pc.utf8_slice_codeunits(
                sampled_words, 0, _MAX_TRAINING_WORD_LENGTH
            )
            words = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(window_sizes)), sampled_words
            )
            yield pa.record_batch(
                {"draw": hashes, "lang": batch["lang"][chunk], "words": words}
            )


def _get_frequent_words(words: pa.Array, most: int) -> pa.Array:
    counts = Counter(words.to_pylist()).most_common(most)
    return pa.array([word for word, count in counts if count > 1], pa.string())


def _generate_mixed_sentences(
    words_by_language: Sequence[pa.Array], settings: TrainingSettings
) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Yield labelled batches of sentences built from word spans in randomly chosen languages."""
    rng = np.random.default_rng(settings.seed)
    words = pa.concat_arrays(words_by_language)
    sizes = np.array([len(arr) for arr in words_by_language])
    for _ in range(settings.steps):
        language_ids = rng.integers(
            len(words_by_language), size=_SENTENCES_PER_STEP * _RUNS_PER_SENTENCE
        )
        lengths = 1 + rng.integers(np.minimum(sizes[language_ids], _LONGEST_RUN))
        starts = (
            np.cumsum(sizes)[language_ids]
            - lengths
            - rng.integers(sizes[language_ids] - lengths + 1)
        )
        offsets = np.append(0, np.cumsum(lengths))[::_RUNS_PER_SENTENCE]
        sentences = pa.ListArray.from_arrays(
            offsets, words.take(concat_ranges(starts, lengths))
        )
        yield sentences, np.repeat(language_ids, lengths)


def _predict_partition(
    tagger: WordTagger, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Batch texts of similar length so they share steps of the forward-backward pass.
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(sizes)
        for chunk in chunk_by_size(
            sizes[order], _MAX_WORK_PER_CHUNK // max(len(tagger.languages), 1)
        ):
            yield _predict_batch(tagger, batch.take(order[chunk]))


def _predict_batch(tagger: WordTagger, docs: pa.RecordBatch) -> pa.RecordBatch:
    label_names = pa.array([*tagger.languages, UNDETERMINED])
    words = extract_words(docs["text"])
    lengths = words.value_lengths().to_numpy() * bool(tagger.languages)
    word_offsets = np.append(0, np.cumsum(lengths))
    nonempty = np.flatnonzero(lengths)
    predictions = np.full(len(docs), len(tagger.languages))
    scores = np.zeros(len(docs))
    labels = np.empty(0, np.int64)
    if len(nonempty):
        marginals = tagger.marginals(words.take(nonempty))
        fractions = (
            np.add.reduceat(marginals, word_offsets[nonempty], dtype=float)
            / lengths[nonempty, None]
        )
        predictions[nonempty], scores[nonempty] = fractions.argmax(
            axis=1
        ), fractions.max(axis=1)
        labels = marginals.argmax(axis=1)

    span_starts = np.union1d(
        word_offsets[nonempty], np.flatnonzero(np.diff(labels)) + 1
    )
    span_offsets = np.searchsorted(span_starts, word_offsets)
    spans = {
        "lang": label_names.take(labels[span_starts]),
        "first_word": span_starts - np.repeat(word_offsets[:-1], np.diff(span_offsets)),
        "n_words": np.diff(span_starts, append=len(labels)),
    }
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": label_names.take(predictions),
            "score": np.clip(scores.round(4), 0, 1),
            "spans": pa.ListArray.from_arrays(
                span_offsets, pa.record_batch(spans).to_struct_array()
            ),
        }
    )
