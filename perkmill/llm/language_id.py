"""Word- and document-level language identification with a linear-chain conditional random field.

Word features are prefixes, suffixes, character n-grams and the word's rank in each language's
lexicon. Learned transition weights add context from neighbouring words. Training needs only one
label per text: passages in different languages are concatenated into code-switched sequences.
Each task trains on one shard of the examples, and the weights are averaged (Mann et al.,
"Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models").
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.frames import attach
from perkmill.llm.runtime import ship_package, store
from perkmill.llm.tasks.arrays import split_text_batches
from perkmill.llm.tasks.chain_field import LinearChainCRF, label_texts
from perkmill.llm.tasks.words import Lexicon, split_words, hash_words
from perkmill.operators.keyed import top_n_per_key
from perkmill.plans.sizing import repartition_if_small
from perkmill.sources.folders import HadoopFolder

MAX_LANGUAGES = 256

_MODEL_FILE = "languages.npz"

# Inference keeps several values per word and language in memory, so batches shrink as the number
# of languages grows.
_TEXT_BYTES_TIMES_LANGUAGES = 2**23

_LABELLED_SCHEMA = """doc_id long, lang_pred string, score double, n_words long,
    spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    Each language's ``lexicon_words`` most frequent words are counted over all labelled texts. The
    weights are fitted on at most ``examples_per_language`` distinct texts, sampled by hash.
    Each of ``shards`` tasks runs ``steps`` gradient steps on passages of up to ``passage_words``
    words; shorter passages make the model more likely to predict a language switch. The model
    stores ``2 ** feature_bits`` four-byte weights per language.
    """

    lexicon_words: int = 1000
    examples_per_language: int = 1000
    shards: int = 4
    steps: int = 300
    passage_words: int = 24
    feature_bits: int = 17


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF whose labels are indices into ``languages``."""

    languages: tuple[str, ...]
    field: LinearChainCRF

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from the directory ``path``."""
        with np.load(
            io.BytesIO(HadoopFolder(spark, path).read_file(_MODEL_FILE))
        ) as arrays:
            lexicon = Lexicon(arrays["keys"], arrays["tags"])
            crf = LinearChainCRF(arrays["parameters"], lexicon, int(arrays["bits"]))
            return cls(tuple(arrays["languages"].tolist()), crf)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        buffer, crf = io.BytesIO(), self.field
        arrays = {
            "parameters": crf.parameters,
            "bits": crf.bits,
            **crf.lexicon._asdict(),
        }
        np.savez_compressed(buffer, languages=np.array(self.languages, str), **arrays)
        HadoopFolder(spark, path).create_file(_MODEL_FILE, buffer.getvalue())

    def identify(self, docs: DataFrame) -> DataFrame:
        """Label every word in ``text`` with forward-backward inference and materialize the result.

        Returns ``doc_id``; ``lang_pred``, the language with the highest expected word count (ties
        broken alphabetically); ``score``, its expected fraction of the words; ``n_words``; and
        ``spans``, the start and end code point offsets of each run of words in one language.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Rows are labelled independently and without truncation, regardless
        of ID or length. Extra columns are ignored, and empty input returns an empty result.
        """
        ship_package(docs.sparkSession)
        crf_broadcast = docs.sparkSession.sparkContext.broadcast(self.field)
        languages = self.languages
        batch_bytes = _TEXT_BYTES_TIMES_LANGUAGES // max(4, len(languages))

        def label_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, batch_bytes):
                columns = label_texts(batch["text"], crf_broadcast.value, languages)
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

        texts = repartition_if_small(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        )
        return store(texts.mapInArrow(label_batches, _LABELLED_SCHEMA), "languages")


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model using only the ``text`` and ``lang`` columns of ``docs``.

    Rows with a null language, a null text or no letters are ignored. Duplicate texts all count
    towards the lexicon but are deduplicated as training examples. Empty input returns a model with
    no languages. More than ``MAX_LANGUAGES`` raises ``ValueError``, to bound the broadcast size.
    """
    ship_package(docs.sparkSession)
    labelled_docs = docs.selectExpr("string(lang) AS lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    examples = store(_shard_training_examples(labelled_docs, settings), "examples")
    language_rows = examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(row.lang for row in language_rows))
    lexicon = _build_lexicon(labelled_docs, languages, settings.lexicon_words)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("lang", "ascending"), ("place", "ascending")])
        words = split_words(sorted_shard["text"].combine_chunks())
        labels = _encode_labels(sorted_shard["lang"], languages)
        seed = shard["shard"][0].as_py()
        shard_crf = LinearChainCRF.untrained(
            len(languages), lexicon, settings.feature_bits
        )
        shard_crf.train(words, labels, settings.steps, settings.passage_words, seed)
        nonzero_indices = np.flatnonzero(shard_crf.parameters)
        return pa.table(
            {
                "slot": nonzero_indices,
                "weight": shard_crf.parameters.flat[nonzero_indices],
            }
        )

    mean_weights = (
        examples.repartitionById(settings.shards, F.col("shard"))
        .groupBy("shard")
        .applyInArrow(train_shard, "slot long, weight float")
        .groupBy("slot")
        .agg(F.expr(f"sum(weight) / {settings.shards} AS weight"))
        .toArrow()
    )
    crf = LinearChainCRF.untrained(len(languages), lexicon, settings.feature_bits)
    crf.parameters.flat[mean_weights["slot"].to_numpy()] = mean_weights[
        "weight"
    ].to_numpy()
    return LanguageModel(languages, crf)


def _shard_training_examples(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample training texts and distribute them so that every ``shard`` covers every language."""
    hashed_docs = labelled_docs.withColumn("draw", F.xxhash64("text"))
    text_hashes = hashed_docs.select("lang", "draw").distinct()
    last_shard = settings.shards - 1
    stride = "int(count(*) OVER (PARTITION BY lang))"
    sampled_hashes = top_n_per_key(
        text_hashes, ["lang"], "draw", settings.examples_per_language
    ).selectExpr(
        "*",
        f"sequence((place - 1) % {settings.shards}, {last_shard}, {stride}) AS shards",
    )
    return (
        attach(hashed_docs, store(sampled_hashes, "draws"), ["lang", "draw"], "inner")
        .distinct()
        .selectExpr("lang", "place", "text", "explode(shards) AS shard")
    )


def _build_lexicon(
    labelled_docs: DataFrame, languages: tuple[str, ...], words_per_language: int
) -> Lexicon:
    """Build a lexicon of each language's most frequent words, tagged by language and log2 rank."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            labels = np.repeat(
                _encode_labels(batch["lang"], languages), np.diff(words.offsets)
            )
            pairs = words.spelling.astype(np.int64) * len(languages) + labels
            pairs, counts = np.unique(pairs, return_counts=True)
            word_ids, label_ids = np.divmod(pairs, len(languages))
            keys = hash_words(words.spellings)[word_ids]
            yield pa.record_batch({"key": keys, "label": label_ids, "uses": counts})

    word_counts = (
        repartition_if_small(labelled_docs)
        .mapInArrow(count_words, "key long, label long, uses long")
        .groupBy("key", "label")
        .agg(F.sum("uses").alias("uses"))
    )
    top_words = top_n_per_key(
        word_counts, ["label"], "uses DESC, key", words_per_language
    ).selectExpr("key", f"floor(log2(place)) * {MAX_LANGUAGES} + label AS tag")
    entries = store(top_words, "lexicon").toArrow()
    keys = entries["key"].to_numpy()
    tags = entries["tag"].to_numpy().astype(np.uint64)
    order = np.lexsort([tags, keys])
    return Lexicon(keys[order], tags[order])


def _encode_labels(
    names: pa.Array | pa.ChunkedArray, languages: tuple[str, ...]
) -> np.ndarray:
    return pc.index_in(names, pa.array(languages, names.type)).to_numpy()
