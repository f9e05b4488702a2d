"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import (
    TextBatchFunction,
    flatten_text_bytes,
    map_text_batches,
)
from tierhouse.llm.byte_network import ByteNetwork, Training, train_network
from tierhouse.llm.corpus import document_id, normalized_text
from tierhouse.llm.sampling import SampleLimits, sample_texts, select_sampling_keys

UNDETERMINED = "und"
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A network and the language label of each class. A model trained without labelled text has neither."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    training_config: Training = Training(),
) -> LanguageModel:
    """Train on a sample, capped by ``sample_limits``, of rows with a ``lang`` and at least one letter in their text."""
    label = F.when(
        normalized_text().rlike(_LETTER), F.col("lang").cast("string")
    ).alias("label")
    sample = sample_texts(docs, select_sampling_keys(docs, label), sample_limits)
    if not len(sample.texts):
        return LanguageModel([], None)
    languages, class_ids = np.unique(sample.labels, return_inverse=True)
    return LanguageModel(
        languages.tolist(),
        train_network(*flatten_text_bytes(sample.texts), class_ids, training_config),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` with each document's most likely language and its probability.

    Prediction uses only the text, which is processed in full, in windows. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input
    gives empty output.
    """
    return docs.select(document_id(), _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``, preserving all columns.

    By default, all of the model's languages are allowed, and the threshold is low enough for a text split
    evenly between two languages. Texts without letters are always dropped. If the model has no languages,
    all other texts are kept unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(normalized_text().rlike(_LETTER))
    prediction = _predict_language(model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    if model.network is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def create_predictor() -> TextBatchFunction:
        pair_tables = model.network.pair_tables()
        language_labels = pa.array(model.languages)

        def predict(texts: pa.Array) -> dict[str, pa.Array]:
            probabilities = model.network.classify(
                *flatten_text_bytes(texts), pair_tables
            )
            has_letter = pc.match_substring_regex(texts, _LETTER)
            return {
                "lang_pred": pc.if_else(
                    has_letter,
                    language_labels.take(probabilities.argmax(axis=1)),
                    UNDETERMINED,
                ),
                "score": pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
            }

        return predict

    return map_text_batches(
        normalized_text(), create_predictor, "lang_pred string, score double"
    )
