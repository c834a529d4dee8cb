"""How likely each person is to buy again, learnt from who came back in the past."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import ntz_literal, sum_cents, whole_days

# Whole numbers with few values each, so that persons form a bounded number of different cases.
FEATURES = {"months_idle": 36, "orders": 10, "spend_doublings": 16, "late_deliveries": 1}


def purchases(fact: DataFrame) -> DataFrame:
    """Delivered orders of known persons and times, with what the model needs of them."""
    return (fact.where((F.col("status_pedido") == "delivered") & F.col("data_compra").isNotNull() & F.col("id_unico_cliente").isNotNull())
            .select(F.col("id_unico_cliente").alias("customer_unique_id"), "data_compra", "data_entrega_cliente", "dias_atraso",
                    "valor_efetivamente_pago"))


def features(bought: DataFrame, as_of) -> DataFrame:
    """Per person, what was known of their purchases at ``as_of``; later purchases and deliveries don't show."""
    now = ntz_literal(as_of)
    late = (F.col("dias_atraso") > 0) & (F.col("data_entrega_cliente") <= now)
    people = (bought.where(F.col("data_compra") <= now).groupBy("customer_unique_id")
              .agg(F.max("data_compra").alias("last"), F.count("*").alias("orders"), sum_cents("valor_efetivamente_pago").alias("cents"),
                   F.count_if(late).alias("late_deliveries")))
    values = {"months_idle": F.floor(whole_days("last", now) / 30), "orders": F.col("orders"), "late_deliveries": F.col("late_deliveries"),
              "spend_doublings": F.floor(F.log2(1 + F.greatest(F.coalesce("cents", F.lit(0)), F.lit(0)) / 100))}
    return people.select("customer_unique_id", *(F.least(values[f], F.lit(most)).cast("int").alias(f) for f, most in FEATURES.items()))


def fit(people: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression of ``retornou`` on the features, and its ``intercept``.

    Persons with equal features are counted first, so the regression handles a
    bounded table in a fixed order and gives the same weights however the rows
    are laid out.  If all or none returned (or there is nobody), so will everybody or nobody.
    """
    cases = people.groupBy(*FEATURES, "retornou").agg(F.count("*").cast("double").alias("n")).orderBy(*FEATURES, "retornou").collect()
    outcomes = {row["retornou"] for row in cases}
    if len(outcomes) < 2:
        return dict.fromkeys(FEATURES, 0.0) | {"intercept": math.inf if True in outcomes else -math.inf}
    schema = ", ".join(f"{f} int" for f in FEATURES) + ", retornou boolean, n double"
    table = people.sparkSession.createDataFrame(cases, schema).coalesce(1).withColumn("label", F.col("retornou").cast("double"))
    model = LogisticRegression(weightCol="n", regParam=1e-4, tol=1e-10, maxIter=200).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table))
    return dict(zip(FEATURES, map(float, model.coefficients))) | {"intercept": float(model.intercept)}


def probability(weights: dict[str, float]) -> Column:
    """Chance of a return, from the features."""
    score = sum((F.col(f) * F.lit(weights[f]) for f in FEATURES), F.lit(weights["intercept"]))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def past_returns(bought: DataFrame, latest, days: int, seed: int) -> DataFrame:
    """Persons as they were ``days`` before ``latest``, whether they came back since, and if they test the model.

    A hash of the person and ``seed`` holds out about a fifth for the test.
    """
    cutoff = latest and latest - timedelta(days=days)
    later = bought.where(F.col("data_compra") > ntz_literal(cutoff)).select("customer_unique_id", F.lit(True).alias("later")).distinct()
    held_out = F.pmod(F.xxhash64("customer_unique_id", F.lit(seed)), F.lit(5)) == 0
    return (features(bought, cutoff).join(later, "customer_unique_id", "left")
            .select("customer_unique_id", *FEATURES, F.coalesce("later", F.lit(False)).alias("retornou"),
                    F.when(held_out, "teste").otherwise("treino").alias("conjunto")))
