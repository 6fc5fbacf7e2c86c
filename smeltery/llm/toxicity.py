"""Score documents for toxicity with a weighted lexicon, and train the lexicon from labels."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, isnull, sqrt, when

from smeltery.llm import documents
from smeltery.llm.arrays import list_array
from smeltery.llm.lexicon import Lexicon, normalise_words
from smeltery.llm.probminhash import Bags
from smeltery.llm.tasks import Columns, map_blocks
from smeltery.operators.frames import aggregate_by_key
from smeltery.runtime.scratch import materialise, scratch_space

THRESHOLD = 0.7

# Common English insults and threats, used as the default lexicon before training.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.7,
    "bitch*": 0.9,
    "cretin*": 0.8,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.8,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "moron*": 0.8,
    "piece of shit": 1.0,
    "scum*": 0.7,
    "shut up": 0.4,
    "stupid": 0.6,
}

# Allowlist of harmless phrases that contain an otherwise offensive word.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "no stupid questions",
    "soap scum",
    "trash bag",
    "trash can",
    "trash collection",
)

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_DENSITY_FLOOR = 0.001
_LSH_BANDS = 6
_MARKER_ODDS = 0.003
_MARKER_PURITY = 16
_MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic model that maps its term density to a probability."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    intercept: float = 12.0
    slope: float = 3.0

    def score(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * self.evidence(texts))

    def evidence(self, texts: list[str]) -> np.ndarray:
        return np.log(
            np.fromiter(map(self._lexicon.density, texts), float) + _DENSITY_FLOOR
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self.weights, self.exceptions)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` between 0 and 1 to every row, based only on that row's full text.

    Null or empty text gets the same score as text with no lexicon matches.
    """
    return documents.restore_columns(_add_scores(docs, model), docs, "text", "score")


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    return documents.restore_columns(
        _add_scores(docs, model).filter(col("score") < threshold), docs, "text"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend a model's lexicon with words and stems that indicate toxicity, then calibrate it.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labels are
    used, with one example per near-duplicate cluster so that shared words do not inflate term
    counts. Label rows containing nulls are ignored, and conflicting labels resolve to 1. Returns
    ``base_model`` unless both classes are present.
    """
    with scratch_space(docs.sparkSession):
        examples = _deduplicate_examples(
            materialise(_build_examples(docs, labels, max_examples))
        )
        base_rate = examples.agg(avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return base_model
        toxic_count = col("toxic")
        clean_count = col("clean")
        term_score = (toxic_count - base_rate * (toxic_count + clean_count)) / sqrt(
            toxic_count + clean_count
        )
        top_terms = (
            _count_terms(examples).orderBy(term_score.desc(), "term").take(max_terms)
        )

        def build_model(held_out_toxic: int, held_out_clean: int) -> ToxicityModel:
            weights = {
                term: _compute_term_weight(
                    toxic_count - held_out_toxic,
                    max(clean_count - held_out_clean, 0),
                    base_rate,
                )
                for term, toxic_count, clean_count in top_terms
            }
            learned_weights = {
                term: weight
                for term, weight in weights.items()
                if weight >= _MIN_WEIGHT
            }
            return replace(
                base_model, weights={**base_model.weights, **learned_weights}
            )

        calibration_data = _leave_one_out_evidence(
            examples, [build_model(0, 1), build_model(1, 0)]
        )
        return _calibrate_model(build_model(0, 0), *calibration_data)


def _add_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    input_df = docs.select(
        documents.text_bytes(), isnull("text").alias("is_null"), documents.carried(docs)
    )

    def score_block(block: pa.RecordBatch) -> Columns:
        texts = [text.decode(errors="replace") for text in block["text"].to_pylist()]
        return dict(
            zip(block.column_names, block.columns), score=model_bc.value.score(texts)
        )

    schema = documents.build_passthrough_schema(
        input_df, "text binary, is_null boolean, score double"
    )
    restored_text = when(~col("is_null"), col("text").cast("string"))
    return map_blocks(input_df, score_block, schema).withColumn("text", restored_text)


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample labelled texts and add LSH band hashes, which near duplicates are likely to share."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = aggregate_by_key(valid_labels, ["doc_id"], toxic="int(max(toxic))")
    sample = documents.bounded_sample(doc_labels, max_examples, col("doc_id"))
    texts = docs.select(documents.doc_id(), documents.valid_text())

    def add_band_hashes(block: pa.RecordBatch) -> Columns:
        bands = Bags.of(block["text"], 4).signatures(2 * _LSH_BANDS).view(np.int32)
        band_hashes = list_array(bands.ravel(), np.arange(len(block) + 1) * _LSH_BANDS)
        return dict(zip(block.column_names, block.columns), families=band_hashes)

    labelled = aggregate_by_key(
        texts.join(broadcast(sample), "doc_id"), ["doc_id", "toxic"], text="max(text)"
    )
    schema = "doc_id long, toxic int, text string, families array<int>"
    return map_blocks(labelled, add_band_hashes, schema)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    exploded_bands = examples.selectExpr(
        "doc_id", "toxic", "posexplode(families) AS (band, family)"
    )
    bucket_min_ids = aggregate_by_key(
        exploded_bands, ["toxic", "band", "family"], doc_id="min(doc_id)"
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(col("count") == _LSH_BANDS)
    )
    return examples.join(broadcast(materialise(canonical_ids)), "doc_id").select(
        "toxic", "text"
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Return toxic and clean document frequencies for words and stems that may indicate toxicity."""

    def count_block_terms(block: pa.RecordBatch) -> Columns:
        total_counts, toxic_counts = Counter(), Counter()
        for is_toxic, text in zip(
            block["toxic"].to_pylist(), block["text"].to_pylist()
        ):
            words = {
                word for word in normalise_words(text) if len(word) <= _MAX_TERM_LENGTH
            }
            stems = {
                word[:size]
                for size in _STEM_LENGTHS
                for word in words
                if len(word) >= size
            }
            terms = [*words, *(stem + "*" for stem in stems)]
            total_counts.update(terms)
            toxic_counts.update(terms if is_toxic else ())
        return {
            "term": list(total_counts),
            "examples": list(total_counts.values()),
            "toxic": [toxic_counts.get(term, 0) for term in total_counts],
        }

    partial_counts = map_blocks(
        examples, count_block_terms, "term string, examples int, toxic int"
    )
    totals = aggregate_by_key(
        partial_counts, ["term"], toxic="sum(toxic)", clean="sum(examples - toxic)"
    )
    return totals.filter("toxic >= 2 AND toxic >= clean / 2")


def _compute_term_weight(toxic_count: int, clean_count: int, base_rate: float) -> float:
    """Return the probability (0 to 1) that a term is a toxicity marker, discounted for low precision.

    Examples containing a neutral term are toxic at the base rate. A marker's precision has a beta
    prior concentrated near 1. Markers are rare, so it takes about four examples to identify one.
    """
    alpha = toxic_count + _MARKER_PURITY
    beta = clean_count + 1
    marker_log_lik = math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)
    neutral_log_lik = toxic_count * math.log(base_rate) + clean_count * math.log(
        1 - base_rate
    )
    marker_prob = _sigmoid(
        math.log(_MARKER_ODDS * _MARKER_PURITY) + marker_log_lik - neutral_log_lik
    )
    return float(
        marker_prob * ((alpha / (alpha + beta) - base_rate) / (1 - base_rate)) ** 3
    )


def _leave_one_out_evidence(
    examples: DataFrame, models_by_label: list[ToxicityModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's evidence (log term density) under leave-one-out weights, and its label."""
    models_bc = examples.sparkSession.sparkContext.broadcast(models_by_label)

    def compute_evidence(block: pa.RecordBatch) -> Columns:
        labels = block["toxic"].to_numpy()
        evidence = np.empty(len(block))
        for label, model in enumerate(models_bc.value):
            texts = block["text"].filter(labels == label).to_pylist()
            evidence[labels == label] = model.evidence(texts)
        return {"evidence": evidence, "toxic": labels}

    evidence_table = map_blocks(
        examples, compute_evidence, "evidence double, toxic int"
    ).toArrow()
    evidence_table = evidence_table.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    return evidence_table["evidence"].to_numpy(), evidence_table["toxic"].to_numpy()


def _calibrate_model(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit the logistic intercept and slope using damped Newton steps.

    Applies weak L2 regularisation towards the model's current coefficients.
    """
    features = np.column_stack([np.ones(len(labels)), evidence])
    prior = np.array([model.intercept, model.slope])
    reg_strength = 0.02
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + reg_strength * (coefficients - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + reg_strength * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, math.hypot(*step))
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
