"""Weighted MinHash fingerprints via consistent weighted sampling, using only DataFrame functions.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A text is a bag
of lowercased words, split on ASCII whitespace and weighted by term frequency. Two fingerprints
match at a sample with a probability equal to the generalised Jaccard similarity of their bags: the
sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    length,
    lit,
    lower,
    sequence,
    split,
    substring,
    transform,
    xxhash64,
)

from smeltery.llm import documents
from smeltery.llm.ordering import lead_in_slice
from smeltery.operators.frames import with_columns, aggregate_by_key

SAMPLES = 64

_DIGITS_PER_SAMPLE = 4

# Pruning threshold. A text's minimum draw is exponential with the total weight as its rate, and
# exceeds this multiple of its mean once in nine million samples. Draws certain to do so are skipped.
_HOPELESS = 16


def fingerprint_documents(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``fingerprint``, with four hex digits per sample.

    Null, empty and blank texts share one fingerprint, distinct from all others. Duplicate rows are
    fingerprinted once but all appear in the output. Other columns are ignored.
    """
    texts = docs.select(documents.doc_id(), documents.valid_text())
    keys = ["doc_id", "text_key"]
    deduped_df = aggregate_by_key(
        with_columns(texts, text_key="xxhash64(text)"),
        keys,
        text="any_value(text)",
        copies="count(*)",
    )
    fingerprints_df = _compute_fingerprints(deduped_df, [*keys, "copies"], num_samples)
    return with_columns(fingerprints_df, copy="explode(sequence(1, copies))").select(
        "doc_id", "fingerprint"
    )


def compare_revisions(ordered_df: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Estimate each document's similarity to its revision and, as a baseline, to the next document.

    Takes the output of :func:`smeltery.llm.ordering.slice_by_id` with an ``edited`` column. Returns
    per document ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the similarities
    ``near_edited`` and ``near_next``. Null revisions are treated as empty. Text is not reshuffled.
    """
    keys = ["slice", "place"]
    ordered_df = with_columns(ordered_df, edited="coalesce(edited, '')")
    versions_df = ordered_df.selectExpr(
        *keys, "posexplode(array(text, edited)) AS (version, text)"
    )
    fingerprints_df = aggregate_by_key(
        _compute_fingerprints(versions_df, [*keys, "version"], num_samples),
        keys,
        fingerprint="min_by(fingerprint, version)",
        edited_fingerprint="max_by(fingerprint, version)",
    )
    fingerprints_df = fingerprints_df.withColumn(
        "next_fingerprint", lead_in_slice("fingerprint")
    )
    metadata_df = ordered_df.filter("NOT is_borrowed").selectExpr(
        *keys,
        "doc_id",
        "bigint(length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
    )
    similarities = {
        "near_edited": similarity(col("fingerprint"), col("edited_fingerprint")),
        "near_next": similarity(col("fingerprint"), col("next_fingerprint")),
    }
    return (
        metadata_df.join(fingerprints_df, keys)
        .withColumns(similarities)
        .drop(*keys, "next_fingerprint")
    )


def similarity(one: Column, other: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints of equal length."""

    def samples_match(start: Column) -> Column:
        return substring(one, start, _DIGITS_PER_SAMPLE) == substring(
            other, start, _DIGITS_PER_SAMPLE
        )

    starts = sequence(lit(1), length(one), lit(_DIGITS_PER_SAMPLE))
    return array_size(F.filter(starts, samples_match)) / array_size(starts)


def _compute_fingerprints(
    texts: DataFrame, keys: Sequence[str], num_samples: int
) -> DataFrame:
    """Compute the fingerprint of each text, uniquely identified by ``keys``.

    Terms and samples are exploded and aggregated rather than kept in arrays, because only that
    form supports codegen. No shuffle is needed if the texts are partitioned by a subset of the keys.
    """
    draws_df = _draw_weighted_samples(_compute_term_weights(texts, keys), num_samples)
    minhashes_df = aggregate_by_key(
        draws_df, [*keys, "sample"], chosen="min_by(xxhash64(seed, step), draw)"
    )
    hex_digits = f"lpad(hex(it.chosen & {16**_DIGITS_PER_SAMPLE - 1}), {_DIGITS_PER_SAMPLE}, '0')"
    sorted_samples = "sort_array(collect_list(struct(sample, chosen)))"
    return aggregate_by_key(
        minhashes_df,
        keys,
        fingerprint=f"lower(array_join(transform({sorted_samples}, it -> {hex_digits}), ''))",
    )


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct term of each text, weighted by run length in its sorted words."""
    words = array_remove(split(lower("text"), r"\s+"), "")
    hashed_df = texts.select(
        *keys, transform(words, lambda word: xxhash64(word)).alias("words")
    )
    # Exploding a one-element array stops the optimizer from inlining and recomputing the expression.
    sorted_df = hashed_df.selectExpr(
        *keys, "explode(array(sort_array(words))) AS sorted"
    ).selectExpr(*keys, "if(size(sorted) = 0, array(0L), sorted) AS words")
    run_ends = (
        "filter(sequence(1, size(words)), i -> NOT words[i - 1] <=> get(words, i))"
    )
    runs_df = sorted_df.selectExpr("*", f"explode(array({run_ends})) AS ends")
    return runs_df.selectExpr("*", "posexplode(ends) AS (term, end)").selectExpr(
        *keys,
        "term",
        "shiftright(words[end - 1], 1) AS first_seed",
        "double(end - coalesce(get(ends, term - 1), 0)) AS weight",
        "double(size(words)) AS total",
    )


def _draw_weighted_samples(terms: DataFrame, num_samples: int) -> DataFrame:
    """Compute the ``draw`` and its quantised log weight, ``step``, for each term and sample.

    Two Gamma(2, 1) variates c and r and a uniform beta depend only on the term and the sample:
    ``step = floor(ln(weight) / r + beta)`` and ``draw = c * exp(-r * (step + 1 - beta))``.

    The sum of two exponentials is Gamma(2, 1), and either one's fraction of the sum is an
    independent uniform. So three exponentials yield all three variates: ``c = e1 + e2``,
    ``r = e3 - ln(e1 / c)`` and ``beta = e3 / r``. The draw is then ``e1 * exp(-r * step)``, which
    reduces to ``e1`` in the common case of weight 1.
    """
    seeded_df = terms.selectExpr(
        "*",
        f"posexplode(sequence(first_seed, first_seed + {num_samples - 1})) AS (sample, seed)",
    )
    uniforms_df = with_columns(
        seeded_df,
        u1=_hash_to_uniform("xxhash64(seed)"),
        u2=_hash_to_uniform("xxhash64(~seed)"),
        u3=_hash_to_uniform("shiftright(xxhash64(seed), 32)"),
    )
    draw_lower_bound = "(1 - u1) * if(weight = 1, 1, u3 / weight)"
    candidates_df = uniforms_df.filter(
        f"{draw_lower_bound} * total <= {_HOPELESS} OR term = 0"
    )
    with_c_df = with_columns(candidates_df, e1="-ln(u1)", c="-ln(u1 * u2)")
    with_r_df = with_columns(with_c_df, r="if(weight = 1, NULL, -ln(u3 * e1 / c))")
    with_step_df = with_columns(
        with_r_df, step="if(weight = 1, 0, floor(ln(weight / u3) / r))"
    )
    return with_columns(with_step_df, draw="if(step = 0, e1, e1 * exp(-r * step))")


def _hash_to_uniform(hash_expr: str) -> str:
    """Map the low 32 bits of a hash to a uniform value in the open interval (0, 1)."""
    return f"(({hash_expr} & {2**32 - 1}L) + 0.5D) * {2.0**-32!r}D"
