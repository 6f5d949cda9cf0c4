"""Document quality learned from preference pairs (Bradley-Terry).

Each pair says that one document is better than another.  The model gives a
document the raw score w.x and a pair the probability sigmoid(w.(x1 - x2)) that
the first is preferred, so fitting it is a logistic regression without
intercept on feature differences.  A quantile of the training scores, at the
share of documents labelled bad, then sets the cut between good and bad.

The model is fitted on all labelled documents, as numbers that stay spread over
the cluster; every document is scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from outagewise.llm.text import logit, map_texts, measure_text
from outagewise.session import stage_table

# Documents of the other label that each labelled one is compared with.
PAIRS_PER_DOCUMENT = 8
# The cut is off by at most one rank in so many, and exact for fewer documents.
CUT_RANKS = 100_000
# Scores from here on count as good.
GOOD = 0.3

# Named so that no column of the input is likely to be in its way.
FEATURES = "quality features"
N_FEATURES = 10


def text_features(text: bytes | None) -> tuple[list[float]]:
    """Shares between 0 and 1, so that long and short texts compare."""
    words, chars, symbols, dup_lines, repeated, lines, upper, digits, distinct = measure_text(text)
    per_word, per_char = 1 / max(words, 1), 1 / max(chars, 1)
    return (
        [
            min(1.0, symbols * per_word),
            min(1.0, 10 * symbols * per_word),
            repeated * per_word,
            float(2 * repeated > words),
            dup_lines / max(lines, 1),
            upper * per_char,
            digits * per_char,
            1 - distinct * per_word if words else 0.0,
            min(1.0, chars * per_word / 20),
            min(1.0, math.log1p(words) / 10),
        ],
    )


class QualityModel(NamedTuple):
    """Weights per feature and the raw score at which documents turn good."""

    weights: Sequence[float]
    cut: float

    def raw(self, features: str) -> Column:
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        products = F.zip_with(features, weights, lambda x, w: x * w)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    def score(self, features: str) -> Column:
        """0 to 1, higher for better; ``GOOD`` at the cut."""
        return 1 / (1 + F.exp(F.lit(self.cut - logit(GOOD)) - self.raw(features)))


def preference_pairs(labelled: DataFrame, per_document: int = PAIRS_PER_DOCUMENT) -> DataFrame:
    """Feature differences of random (good, bad) pairs, half of them reversed.

    ``labelled`` has ``doc_id``, ``quality`` and the features.  The documents of
    each label are dealt into as many slots as there are, and all of the other
    label draw slots, so every document takes part and the number of pairs follows
    the documents and not the product.
    """
    good, bad = labelled.where("quality = 1"), labelled.where("quality = 0")
    turned = F.col("draw") % 2 == 0

    def drawn(own: DataFrame, others: DataFrame, own_name: str, other_name: str) -> DataFrame:
        slots = F.lit(max(1, others.count()))
        dealt = others.select(F.pmod(F.xxhash64("doc_id"), slots).alias("slot"), F.col(FEATURES).alias(other_name))
        draws = own.select(
            "doc_id",
            F.col(FEATURES).alias(own_name),
            F.explode(F.sequence(F.lit(1), F.lit(per_document))).alias("draw"),
        ).withColumn("slot", F.pmod(F.xxhash64("doc_id", "draw"), slots))
        return dealt.join(draws, "slot").select("better", "worse", "draw")

    difference = F.zip_with("better", "worse", lambda a, b: F.when(turned, b - a).otherwise(a - b))
    pairs = drawn(bad, good, "worse", "better").union(drawn(good, bad, "better", "worse"))
    return pairs.select(
        array_to_vector(difference).alias("features"),
        F.when(turned, 0.0).otherwise(1.0).alias("label"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality 0 or 1) covers.

    Rows without label, id or document are ignored; all others take part.  Texts are
    measured before they meet their labels, so only numbers are shuffled.  If all
    labels seen are equal there is nothing to compare, and every document gets that
    label (good without any label).
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    measured = map_texts(docs, f"`{FEATURES}` array<double>", lambda: text_features, ["doc_id"])
    labelled = stage_table(measured.join(known, "doc_id"), "labelled-documents")
    counts = {row[0]: row[1] for row in labelled.groupBy("quality").count().collect()}
    n_bad, total = counts.get(0, 0), sum(counts.values())
    undecided = QualityModel([0.0] * N_FEATURES, 20.0 if n_bad else -20.0)
    if n_bad in (0, total):
        return undecided
    pairs = stage_table(preference_pairs(labelled), "preference-pairs")
    if pairs.select("label").distinct().count() < 2:
        return undecided._replace(cut=-20.0)
    weights = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(pairs).coefficients
    ranking = QualityModel([float(w) for w in weights], 0.0)
    around = [(n_bad - 0.5) / total, (n_bad + 0.5) / total]
    cuts = labelled.select(F.percentile_approx(ranking.raw(FEATURES), around, CUT_RANKS)).first()[0]
    return ranking._replace(cut=sum(cuts) / 2)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, 0 to 1 and higher for better, to every row of ``docs``.

    Only the whole text enters the score; null counts as empty, and repeated
    rows score alike.  Keeps all other columns, or those in ``keep``; a column
    named ``score`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "score"]
    measured = map_texts(docs, f"`{FEATURES}` array<double>", lambda: text_features, kept)
    return measured.select(*kept, model.score(FEATURES).alias("score"))


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(text.as_py())[0] for text in texts.cast(pa.binary())], pa.list_(pa.float64()))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, columns unchanged.

    Python gets the texts alone; the rows themselves stay in Spark.
    """
    model = fit_quality(docs, labels)
    measured = docs.select(F.struct("*").alias("row"), _features("text").alias(FEATURES))
    return measured.where(model.score(FEATURES) >= threshold).select("row.*")
