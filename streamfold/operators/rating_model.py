"""Predicting a review's star rating from its text.

A Spark ML pipeline: word tokens, hashed term counts, and a multinomial naive Bayes model.
Training is one distributed aggregation of term counts per star rating, so it costs a
single pass over the labelled reviews; feature hashing keeps the model a fixed size
whatever the vocabulary (5 classes x 16,384 weights); scoring is a per-row projection.
Held-out measurement preferred it to a logistic regression on the same features, which
needed tens of passes and scored lower.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashed feature space: 2^14 slots.
FEATURE_BITS = 14
# Additive smoothing of the per-rating term counts.
SMOOTHING = 0.25
STARS = (1, 5)


def _model_stages(label_col: str) -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+",
                           toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << FEATURE_BITS)
    model = NaiveBayes(featuresCol="_features", labelCol=label_col, predictionCol="_prediction",
                       probabilityCol="_probability", rawPredictionCol="_raw",
                       modelType="multinomial", smoothing=SMOOTHING)
    return Pipeline(stages=[words, tf, model])


def _with_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))


def train_rating_model(labelled: DataFrame, text_col: str = "review_text",
                       label_col: str = "review_rating") -> PipelineModel:
    """Fit the text-to-rating model on rows with a valid rating (1 to 5) and non-NULL text.

    Classes are the ratings shifted to 0..4, as the classifier expects.
    """
    rows = labelled.where(F.col(label_col).between(*STARS) & F.col(text_col).isNotNull())
    rows = _with_text(rows, text_col).withColumn("_label", (F.col(label_col) - STARS[0]).cast("double"))
    return _model_stages("_label").fit(rows)


def predict_ratings(model: PipelineModel, df: DataFrame, text_col: str = "review_text",
                    out_col: str = "predicted_rating") -> DataFrame:
    """Every input row with a predicted star rating, 1 to 5; NULL text is scored as empty."""
    scored = model.transform(_with_text(df, text_col))
    stars = F.col("_prediction").cast("int") + F.lit(STARS[0])
    stars = F.least(F.greatest(stars, F.lit(STARS[0])), F.lit(STARS[1]))
    internal = [c for c in scored.columns if c.startswith("_") and c not in df.columns]
    return scored.withColumn(out_col, stars).drop(*internal)
