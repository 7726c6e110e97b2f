"""Quality classifier: logistic regression on hashed words, trained on labelled documents."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.frames import join_by_size

WORD_BUCKETS = 1 << 16
LEAST_CHANCE = 0.25          # of being good, for a document to be kept: 99 % of unseen good documents have more


def classify(docs: DataFrame, labels: DataFrame, least: float = LEAST_CHANCE) -> DataFrame:
    """(doc_id, chance, keep) of every document: how likely it is good, judged by its words.

    Good are the documents labelled quality 1 and not toxic, all others with a quality are bad; where
    labels of a document differ, it is bad.  Texts without words have no chance and are kept, and so is
    everything where the labels don't name both good and bad documents.  Repeated rows are judged each;
    other columns are ignored.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = (labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min(good).alias("label")).checkpoint())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    labelled = join_by_size(texts, known, "doc_id", "inner").where(F.col("text").rlike(r"\S"))
    if labelled.select("label").distinct().count() < 2:
        return texts.select("doc_id", F.lit(None).cast("double").alias("chance"), F.lit(True).alias("keep"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS, binary=True),
        LogisticRegression(featuresCol="counts", labelCol="label", regParam=0.01, maxIter=20),
    ]).fit(labelled)
    chance = F.when(F.size("words") > 0, vector_to_array("probability")[1])
    return (model.transform(texts).select("doc_id", chance.alias("chance"))
            .withColumn("keep", F.coalesce(F.col("chance") >= least, F.lit(True))))
