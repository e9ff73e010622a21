"""Save and load fitted models.

A saved model is an MLlib pipeline that maps lemmas to class names. Its ``words`` folder holds the lookup tables used
to lemmatize the body and summary, so a scorer can reproduce the training preprocessing without other inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.feature import IDFModel, NGram

from starsift.functions.labels import CLASSES
from starsift.operators.classifiers import SentimentModel
from starsift.operators.features import BIGRAMS
from starsift.operators.preparation import TextPreprocessor
from starsift.operators.scoring import ModelNotFoundError, Scorer, ServingModel
from starsift.operators.word_classes import Tagger
from starsift.operators.word_tables import WordTable
from starsift.session import run_concurrently
from starsift.sources.folders import Folder, VersionedOutput


def save_model(
    model: SentimentModel,
    folder: Folder,
    preprocessor: TextPreprocessor,
    lexicon: WordTable | None = None,
) -> None:
    """Save the pipeline, preprocessing tables and optional opinion lexicon, replacing any previous version."""
    tables = {
        "stop_words": preprocessor.stop_words,
        "lemma_forms": preprocessor.lemma_forms,
        "tagged_words": preprocessor.tagger and preprocessor.tagger.words,
        "endings": preprocessor.tagger and preprocessor.tagger.endings,
        "lexicon": lexicon,
    }

    def write_artifacts(path: str) -> None:
        model.pipeline.save(path)
        names = [name for name, table in tables.items() if table]
        run_concurrently(
            folder.spark,
            lambda name: tables[name].entries.write.parquet(f"{path}/words/{name}"),
            names,
        )

    VersionedOutput(folder).replace(write_artifacts)


def is_saved_model(folder: Folder) -> bool:
    """Return whether ``folder`` contains a model written by :func:`save_model`."""
    path = VersionedOutput(folder).current()
    return path is not None and Folder(folder.spark, f"{path}/words").exists()


def _current_version_path(folder: Folder) -> str:
    if not is_saved_model(folder):
        raise ModelNotFoundError(f"There is no saved model at {folder.path}")
    return VersionedOutput(folder).current()


def load_model(folder: Folder) -> SentimentModel:
    """Load the latest model saved in ``folder``."""
    return SentimentModel(PipelineModel.load(_current_version_path(folder)))


def load_scorer(folder: Folder) -> Scorer:
    """Build a scorer using only the latest model artifacts in ``folder``."""
    path = _current_version_path(folder)
    names = Folder(folder.spark, f"{path}/words").names()
    tables = {
        name: WordTable(
            folder.spark.read.parquet(f"{path}/words/{name}"), "word", "value"
        )
        for name in names
    }
    tagger = (
        Tagger(tables["tagged_words"], tables["endings"])
        if "endings" in tables
        else None
    )
    preprocessor = TextPreprocessor(
        tables.get("stop_words"), tables.get("lemma_forms"), tagger
    )
    serving_model = to_serving_model(SentimentModel(PipelineModel.load(path)))
    return Scorer(
        serving_model, preprocessor, reads_summary=True, lexicon=tables.get("lexicon")
    )


def _build_serving_model(
    idf: np.ndarray, classifier: Transformer, classes: Sequence[str], ngram_size: int
) -> ServingModel:
    if isinstance(classifier, LogisticRegressionModel):
        fitted_params = (
            classifier.coefficientMatrix.toArray(),
            classifier.interceptVector.toArray(),
        )
    elif isinstance(classifier, NaiveBayesModel):
        fitted_params = classifier.theta.toArray(), classifier.pi.toArray()
    else:
        raise ValueError(
            f"Only logistic and naive Bayes models can be served, not a {type(classifier).__name__}"
        )
    if fitted_params[0].shape != (classifier.numClasses, len(idf)):
        raise ValueError(
            f"A served model needs a weight for each class and each of its {len(idf)} buckets"
        )

    weights = np.zeros((len(CLASSES), len(idf)))
    intercepts = np.full(len(CLASSES), -np.inf)
    for name, coefficients, intercept in zip(classes, *fitted_params):
        weights[CLASSES.index(name)], intercepts[CLASSES.index(name)] = (
            coefficients,
            intercept,
        )
    # When trained on a single class, MLlib gives that class an infinite intercept.
    if np.isposinf(intercepts).any():
        intercepts = np.where(np.isposinf(intercepts), 0.0, -np.inf)
    return ServingModel(idf, weights, intercepts, ngram_size)


def to_serving_model(model: SentimentModel) -> ServingModel:
    """Convert a logistic regression or naive Bayes model for serving. Unseen classes are never predicted."""
    ngram_size = next(
        (stage.getN() for stage in model.pipeline.stages if isinstance(stage, NGram)), 1
    )
    return _build_serving_model(model.idf, model.classifier, model.classes, ngram_size)


def import_mllib_model(
    idf_path: str, classifier_path: str, classes: Sequence[str] = CLASSES
) -> ServingModel:
    """Build a serving model from a separately saved MLlib ``IDFModel`` and ``LogisticRegressionModel``."""
    idf = IDFModel.load(idf_path).idf.toArray()
    if len(idf) != BIGRAMS.buckets:
        raise ValueError(
            f"Only a model over {BIGRAMS.buckets} bigram buckets can be imported"
        )
    return _build_serving_model(
        idf, LogisticRegressionModel.load(classifier_path), classes, BIGRAMS.length
    )
