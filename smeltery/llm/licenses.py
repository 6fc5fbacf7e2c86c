"""Detect licence notices with a trained paragraph classifier, using only DataFrame functions.

A multinomial logistic regression over sparse word 1- to 3-grams predicts each paragraph's licence
family, or ``unknown``. Its temperature and the bias of the unknown class are calibrated on
held-out paragraphs. A prediction is *confirmed* if the paragraph also contains nearly all of one
of that family's templates.
"""

import itertools
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from smeltery.llm import documents, license_texts
from smeltery.llm.license_texts import FAMILIES, UNKNOWN
from smeltery.llm.literals import json_literal, literal_table
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialise, scratch_space

CLASSES = (UNKNOWN, *FAMILIES)

# English stop words. N-grams consisting only of these are excluded from the features.
STOP_WORDS = frozenset(
    """a all an and any are as be by can for have in into is it may more no of one or shall should
    that the this to with you""".split()
)

_TEMPERATURES = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-2.0, -1.0, 0.0, 1.0, 2.0, 3.0)
_FINDING_SCHEMA = """struct<paragraph: int, family: string, probability: double,
    template_share: double, confirmed: boolean>"""


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier. Feature ids index into ``ngrams``, and class labels into ``CLASSES``.

    The n-grams come only from known licence texts, so the model's size is corpus-independent.
    """

    ngrams: list[str]
    templates: list[
        list[list[int]]
    ]  # Bigram and trigram feature ids, per class and template.
    weights: list[list[float]]  # Indexed by feature, then class.
    intercepts: list[float]

    def logits(self, features: Column) -> Column:
        weights = json_literal(self.weights, "array<array<double>>")
        return aggregate(
            features,
            json_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda x, y: x + y),
        )

    def template_share(self, features: Column, label: Column) -> Column:
        """Return the highest fraction of features matched in any template of class ``label``."""

        def compute_share(template: Column) -> Column:
            return F.size(array_intersect(template, features)) / F.size(template)

        templates = json_literal(self.templates, "array<array<array<int>>>")
        return array_max(transform(templates[label], compute_share))


def train_license_model(
    docs: DataFrame, background_documents: int = 2000, examples_per_family: int = 120
) -> LicenseModel:
    """Fit and calibrate the classifier.

    Each family is trained on variants of its templates. The unknown class is trained on synthetic
    negatives and on paragraphs from at most ``background_documents`` rows of ``docs``, excluding
    paragraphs that resemble a template. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    model = _init_model(spark)
    synthetic_rows = [
        {"row_key": str(i), "text": text, "label": CLASSES.index(family)}
        for i, (text, family) in enumerate(
            license_texts.generate_labelled_paragraphs(examples_per_family)
        )
    ]
    synthetic_df = literal_table(
        spark, synthetic_rows, "row_key: string, text: string, label: int"
    )
    sample = documents.bounded_sample(
        _select_texts(docs), background_documents, col("row_key")
    )
    resembles_template = exists(
        sequence(lit(1), lit(len(FAMILIES))),
        lambda label: model.template_share(col("features"), label) >= 0.5,
    )
    background = _extract_features(sample, model.ngrams).filter(~resembles_template)
    examples = _extract_features(synthetic_df, model.ngrams).unionByName(
        with_columns(background, label="0")
    )
    with scratch_space(spark):
        examples = materialise(
            with_columns(examples, held_out="xxhash64(row_key, paragraph) % 4 = 0")
        )
        model = _fit_model(model, examples.filter("NOT held_out"))
        return _calibrate_model(model, examples.filter("held_out"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    paragraph_break: str = "\n",
    min_probability: float = 0.5,
    min_template_share: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``licenses`` sorted by name, and all ``findings``.

    A finding is a paragraph classified into a family with at least ``min_probability``. It has the
    zero-based paragraph index, ``family``, ``probability``, ``template_share`` and a ``confirmed``
    flag. ``paragraph_break`` is a regular expression; use ``\\n\\s*\\n`` for wrapped text.

    Null and empty texts have no findings. Duplicate rows and rows with a null id are preserved.
    Ties are broken by order in ``CLASSES``. Other columns are ignored.
    """
    texts = _select_texts(docs)
    paragraphs = _extract_features(texts, model.ngrams, paragraph_break)
    scored = paragraphs.withColumn(
        "logits", explode(array(model.logits(col("features"))))
    )
    predictions = with_columns(
        scored,
        label="int(array_position(logits, array_max(logits))) - 1",
        probability=f"exp(array_max(logits) - {_log_sum_exp('logits')})",
    ).filter((col("label") > 0) & (col("probability") >= min_probability))
    template_share = model.template_share(col("features"), col("label"))
    finding = struct(
        "paragraph",
        lit(list(CLASSES))[col("label")].alias("family"),
        "probability",
        "template_share",
        (col("template_share") >= min_template_share).alias("confirmed"),
    )
    findings_by_row = (
        predictions.withColumn("template_share", template_share)
        .groupBy("row_key")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    doc_keys = docs.select(documents.row_key(), documents.doc_id())
    docs_with_findings = with_columns(
        lookup_join(doc_keys, findings_by_row, "row_key", "row_key", "left"),
        findings=f"coalesce(findings, cast(array() AS array<{_FINDING_SCHEMA}>))",
    )
    licenses_expr = (
        "array_sort(array_distinct(filter(findings, it -> it.confirmed).family))"
    )
    return docs_with_findings.selectExpr(
        "doc_id", f"{licenses_expr} AS licenses", "findings"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(documents.row_key(), documents.valid_text())


def _tokenise(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens, dropping versions but keeping CC0 intact."""
    normalised = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(
        normalised, lit(r"cc0|[al]?gpl(?=v\d)|\p{L}++(?!(?<=\bv)\d)"), 0
    )


def _extract_features(
    texts: DataFrame, ngrams: list[str], paragraph_break: str = "\n"
) -> DataFrame:
    """Return one row per paragraph with ``features``; paragraphs without any can only be unknown.

    Words are joined to the broadcast vocabulary first, so n-grams are only checked where one can
    start, and only matched features are shuffled.
    """
    entries_by_first_word = {}
    for feature_id, ngram in enumerate(ngrams):
        first, second, third = [*ngram.split(), None, None][:3]
        entry = {"feature": feature_id, "second": second, "third": third}
        entries_by_first_word.setdefault(first, []).append(entry)
    vocabulary = literal_table(
        texts.sparkSession,
        [
            {"word": word, "entries": entries}
            for word, entries in entries_by_first_word.items()
        ],
        "word: string, entries: array<struct<feature: int, second: string, third: string>>",
    )
    key_columns = [name for name in texts.columns if name != "text"]
    paragraphs = posexplode(split("text", paragraph_break)).alias("paragraph", "text")
    tokenised = texts.select(*key_columns, paragraphs).withColumn(
        "words", _tokenise(col("text"))
    )
    # Exploding a bare column would make the optimizer infer a filter that repeats the tokenisation.
    matches = (
        tokenised.selectExpr("*", "posexplode(concat(words)) AS (at, word)")
        .join(broadcast(vocabulary), "word")
        .selectExpr("*", "inline(entries)")
        .filter("second IS NULL OR second = get(words, at + 1)")
        .filter("third IS NULL OR third = get(words, at + 2)")
    )
    return aggregate_by_key(
        matches,
        [*key_columns, "paragraph"],
        features="sort_array(collect_set(feature))",
    )


def _init_model(spark: SparkSession) -> LicenseModel:
    feature_texts = license_texts.get_feature_texts()
    tokenised = transform(json_literal(feature_texts, "array<string>"), _tokenise)
    words_by_text = dict(
        zip(feature_texts, spark.range(1).select(tokenised).first()[0])
    )

    def extract_ngrams(text: str, sizes: tuple[int, ...]) -> set[str]:
        words = words_by_text[text]
        windows = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return {
            " ".join(window) for window in windows if not STOP_WORDS.issuperset(window)
        }

    ngrams = sorted(
        set().union(*(extract_ngrams(text, (1, 2, 3)) for text in feature_texts))
    )
    ngram_to_id = {ngram: feature_id for feature_id, ngram in enumerate(ngrams)}
    templates = [
        [
            sorted(map(ngram_to_id.get, extract_ngrams(text, (2, 3))))
            for text in family.templates()
        ]
        for family in FAMILIES.values()
    ]
    return LicenseModel(ngrams, [[], *templates], weights=[], intercepts=[])


def _fit_model(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(feature_id) for feature_id in range(len(model.ngrams))], "terms", "vector"
    )
    # The sample is bounded, so use one sorted partition: each iteration then runs as a single task
    # with a deterministic summation order.
    sorted_examples = examples.coalesce(1).sortWithinPartitions("row_key", "paragraph")
    vectors = vectorizer.transform(
        with_columns(sorted_examples, terms="cast(features AS array<string>)")
    )
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-3,
        standardization=False,
        maxIter=40,
    )
    fitted = regression.fit(vectors)
    return replace(
        model,
        weights=fitted.coefficientMatrix.toArray().T.round(4).tolist(),
        intercepts=fitted.interceptVector.toArray().round(4).tolist(),
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class bias by log loss, and apply the best pair."""
    grid = [
        {"temperature": temperature, "bias": bias}
        for temperature, bias in itertools.product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]
    trials = held_out.withColumn("raw", model.logits(col("features"))).select(
        "*",
        inline(json_literal(grid, "array<struct<temperature: double, bias: double>>")),
    )
    trials = with_columns(
        trials, logits="transform(raw, (x, i) -> x / temperature + if(i = 0, bias, 0))"
    )
    loss_expr = f"round(avg({_log_sum_exp('logits')} - logits[label]), 9)"
    losses = aggregate_by_key(trials, ["temperature", "bias"], loss=loss_expr)
    temperature, bias, _ = losses.orderBy("loss", "temperature", "bias").first()
    unknown_intercept, *family_intercepts = (
        intercept / temperature for intercept in model.intercepts
    )
    return replace(
        model,
        weights=[
            [round(weight / temperature, 4) for weight in row] for row in model.weights
        ],
        intercepts=[unknown_intercept + bias, *family_intercepts],
    )


def _log_sum_exp(values: str) -> str:
    shifted_sum = (
        f"aggregate({values}, 0D, (total, x) -> total + exp(x - array_max({values})))"
    )
    return f"(array_max({values}) + ln({shifted_sum}))"
