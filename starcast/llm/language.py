"""Two-stage language identification: predict the family, then the language within it."""

import io
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common.arrays import from_list_array
from starcast.llm.common.logistic import sigmoid
from starcast.llm.common.ngrams import ngram_counts
from starcast.llm.common.rows import Passengers, sample_per_class
from starcast.llm.common.runtime import map_columns, map_groups, stored
from starcast.llm.common.texts import Texts
from starcast.operators.sizing import repartition_across_cores
from starcast.sources import filesystem
from starcast.workspace import scratch_scope

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 5)
HASH_BITS = 15
# Each classifier takes 128 KB, so this caps the broadcast model at 128 MB.
MAX_CLASSIFIERS = 2**10

# Groups of related languages, by ISO 639-1 code. Any unlisted language forms its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
    "dravidian": "kn ml ta te",
}

_SVM_COST = 10.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.01
# Sigmoid slope mapping a margin to a confidence: 0.5 at the decision boundary, 0.98 at margin 1.
_CONFIDENCE_SLOPE = 4.0

# The languages in the positive and negative classes of one binary SVM.
BinaryTask = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageModel:
    """Linear SVMs, stored as weight matrices with one row per hashed n-gram.

    ``family_weights`` has a one-vs-rest column per family. ``pair_weights`` has a matrix per
    family, with a one-vs-one column for each pair of its languages.
    """

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Return the predicted ``language`` and its confidence ``score`` for each text."""
        predictions = [self._choose(*vector) for vector in _vectorize_texts(column)]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new NumPy archive at ``path``."""
        buffer = io.BytesIO()
        matrices = self.family_weights, *self.pair_weights
        np.savez_compressed(buffer, *matrices, families=json.dumps(self.families))
        filesystem.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        archive = dict(np.load(io.BytesIO(filesystem.read_bytes(spark, path))))
        families = json.loads(archive.pop("families").item())
        family_weights, *pair_weights = archive.values()
        return cls(families, family_weights, pair_weights)

    def _choose(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        if not self.families:
            return UNDETERMINED, 0.0
        family, score = 0, 1.0
        if len(self.families) > 1:
            margins = values @ self.family_weights.take(features, 0)
            family, runner_up = np.argsort(-margins, kind="stable")[:2]
            score = _margin_to_confidence((margins[family] - margins[runner_up]) / 2)
        languages = self.families[family]
        votes = [0] * len(languages)
        min_margins = [np.inf] * len(languages)
        margins = values @ self.pair_weights[family].take(features, 0)
        for (first, second), margin in zip(
            combinations(range(len(languages)), 2), margins
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first] = min(min_margins[first], margin)
            min_margins[second] = min(min_margins[second], -margin)
        best_idx = max(range(len(languages)), key=lambda i: (votes[i], min_margins[i]))
        return languages[best_idx], score * _margin_to_confidence(min_margins[best_idx])


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from up to ``texts_per_language`` distinct texts of each.

    Rows with no language, or no letter in their text, are ignored. A tag such as ``pt-BR`` belongs
    to the family of its primary subtag. Each binary classifier is fitted in a single task, on about
    ``texts_per_language`` texts per class. Raises an error if there are more than ``MAX_CLASSES``
    languages, or if the families are so large that they need over ``MAX_CLASSIFIERS`` classifiers.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_per_class(
            docs.filter(_has_letter()), "lang", "text", texts_per_language
        )
        return _fit(stored(sample), texts_per_language, families)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row of ``docs``, using only its full ``text``.

    The score ranges from 0 to 1. A text that is null or has no letter gets ``und`` and 0, as does
    every text if the model is empty. Ties go to the language that sorts first.
    """
    rows, passthrough = Passengers.board(docs, "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_columns(
        lambda column: broadcast_model.value.predict(column),
        "language string, score double",
        F.col("text"),
    )
    predicted = repartition_across_cores(rows).withColumns(
        {"_choice": prediction, "_has_letter": _has_letter()}
    )
    output_columns = {
        "lang_pred": F.expr(f"if(_has_letter, _choice.language, '{UNDETERMINED}')"),
        "lang_score": F.expr("if(_has_letter, _choice.score, 0D)"),
    }
    return passthrough.alight(predicted.withColumns(output_columns), *output_columns)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _margin_to_confidence(margin: float) -> float:
    return float(sigmoid(_CONFIDENCE_SLOPE * margin))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    groups: dict[str, list[str]] = {}
    for language in languages:
        code = language.lower().replace("_", "-").partition("-")[0]
        groups.setdefault(family_by_code.get(code, code), []).append(language)
    return list(groups.values())


def _vectorize_texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse unit vector per text: hashed n-grams and their square-rooted frequencies."""
    for _, texts in Texts.slices(column):
        offsets, features, counts = ngram_counts(texts, NGRAM_SIZES, HASH_BITS)
        totals = np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
        values = np.sqrt(counts / totals, dtype=np.float32)
        yield from zip(
            np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
        )


def _fit(
    sample: DataFrame, texts_per_class: int, families: Mapping[str, str]
) -> LanguageModel:
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    groups = _group_by_family(languages, families)
    complements = [
        [other for other in languages if other not in group] for group in groups
    ]
    task_groups = [
        [(group, rest) for group, rest in zip(groups, complements) if rest],
        *(
            [([first], [second]) for first, second in combinations(group, 2)]
            for group in groups
        ),
    ]
    weights = _fit_binary_tasks(sample, list(chain(*task_groups)), texts_per_class)
    weight_blocks = np.split(
        weights, np.cumsum([len(tasks) for tasks in task_groups])[:-1]
    )
    family_weights, *pair_weights = (
        np.ascontiguousarray(block.T) for block in weight_blocks
    )
    return LanguageModel(groups, family_weights, pair_weights)


def _fit_binary_tasks(
    sample: DataFrame, tasks: list[BinaryTask], texts_per_class: int
) -> np.ndarray:
    if len(tasks) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These families need over {MAX_CLASSIFIERS} machines. Split the largest."
        )
    if not tasks:
        return np.zeros((0, 2**HASH_BITS), np.float32)
    assignments = [
        {
            "contest": task_id,
            "lang": lang,
            "sign": sign,
            "quota": -(-texts_per_class // len(class_langs)),
        }
        for task_id, task in enumerate(tasks)
        for class_langs, sign in zip(task, (1, -1))
        for lang in class_langs
    ]
    assignments_df = F.broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    examples = sample.join(assignments_df, "lang").filter("rank <= quota")
    fitted = map_groups(
        examples, "contest", _fit_svm, "contest long, weights array<float>"
    )
    _, weights = from_list_array(fitted.toArrow().sort_by("contest")["weights"])
    return weights.reshape(len(tasks), -1)


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    vectors = list(_vectorize_texts(examples["text"]))
    labels = examples["sign"].to_pylist()
    weights = np.zeros(2**HASH_BITS)
    duals = np.zeros(len(labels))
    diagonal_term = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            features, values = vectors[i]
            gradient = (
                labels[i] * (weights.take(features) @ values)
                - 1
                + diagonal_term * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + diagonal_term))
            if step:
                duals[i] += step
                weights[features] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.astype(np.float32)]}
    )
