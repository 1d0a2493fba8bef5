"""Logistic regression of response on baseline percentages, age and sex.

Every step of the fit is one aggregation over the subjects, so only the sums
of each population reach Spark's driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, RESPONSES, StudyConfig
from ..operators.cohorts import baseline_sample_filter, cohort_subject_filter
from ..operators.frequencies import relative_frequencies
from ..session import job_folder
from ..sources.tables import read_store, table_path
from ..sources.warehouse import Warehouse

MAX_STEPS = 40
#: Terms of the model: constant, percentage, age, male.
TERMS = range(4)
PAIRS = [(i, j) for i in TERMS for j in TERMS if i <= j]


def _per_population(values: dict[str, list[float]]) -> Column:
    entries = [c for name, row in values.items() for c in (F.lit(name), F.array(*[F.lit(float(x)) for x in row]))]
    return F.create_map(*entries)[F.col("population")]


def _sums(people: DataFrame, scales: dict[str, list[float]], trial: dict[str, np.ndarray]) -> dict:
    """Log-likelihood, its gradient and the information matrix at some coefficients."""
    rows = people.where(F.col("population").isin(*trial)).select(
        "yes", "population", _per_population({p: scales[p] for p in trial}).alias("s"), _per_population(trial).alias("b"), "value", "age", "male"
    )
    x = [F.lit(1.0), (F.col("value") - F.col("s")[0]) / F.col("s")[1], (F.col("age") - F.col("s")[2]) / F.col("s")[3], F.col("male")]
    rows = rows.select("population", "yes", "b", *[x[i].alias(f"x{i}") for i in TERMS])
    rows = rows.withColumn("z", sum((F.col("b")[i] * F.col(f"x{i}") for i in TERMS), F.lit(0.0)))
    rows = rows.withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
    fit = F.col("yes") * F.col("z") - F.greatest(F.col("z"), F.lit(0.0)) - F.log1p(F.exp(-F.abs("z")))
    found = rows.groupBy("population").agg(
        F.sum(fit).alias("fit"),
        F.array(*[F.sum((F.col("yes") - F.col("p")) * F.col(f"x{i}")) for i in TERMS]).alias("gradient"),
        F.array(*[F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in PAIRS]).alias("information"),
    )
    return {r["population"]: r for r in found.collect()}


def fit_response(people: DataFrame, scales: dict[str, list[float]]) -> dict[str, tuple[float, float]]:
    """Coefficient of the percentage and its standard error, per population.

    Newton's method, halving steps that lose likelihood. Populations without a
    unique finite fit (collinear terms, separated responses) are left out.
    """
    trial = {p: np.zeros(len(TERMS)) for p, s in scales.items() if s[1] and s[3]}
    step = {p: np.zeros(len(TERMS)) for p in trial}
    best = dict.fromkeys(trial, -math.inf)
    fits = {}
    for _ in range(MAX_STEPS):
        if not trial:
            break
        for p, r in _sums(people, scales, trial).items():
            if r["fit"] < best[p] - 1e-9 * abs(best[p]):
                step[p] = step[p] / 2
                trial[p] = trial[p] - step[p]
                continue
            best[p] = r["fit"]
            information = np.zeros((len(TERMS),) * 2)
            for (i, j), value in zip(PAIRS, r["information"], strict=True):
                information[i, j] = information[j, i] = value
            if not np.isfinite(information).all() or np.linalg.cond(information) > 1e12:
                del trial[p]
                continue
            step[p] = np.linalg.solve(information, np.array(r["gradient"]))
            if np.abs(step[p]).max() < 1e-8:
                scale = scales[p][1]
                fits[p] = float(trial[p][1] / scale), float(math.sqrt(np.linalg.inv(information)[1, 1]) / scale)
                del trial[p]
            else:
                trial[p] = trial[p] + step[p]
    return fits


def adjusted_response_odds(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Odds ratio of response per percentage point of each population at baseline.

    Adjusted for age and sex, with a 95% interval and p-value; these are null
    where the subjects allow no unique finite fit.
    """
    complete = F.col("response").isin(*RESPONSES) & F.col("sex").isin("M", "F") & F.col("age").isNotNull()
    shares = relative_frequencies(read_store(spark, folder), baseline_sample_filter(cfg), cohort_subject_filter(cfg) & complete, ("age", "sex"))
    people = (
        shares.where(F.col("percentage").isNotNull())
        .groupBy("population", "subject", "response", "age", "sex")
        .agg(F.avg("percentage").alias("value"))
        .select(
            "population", "value", F.col("age").cast("double").alias("age"),
            (F.col("sex") == "M").cast("double").alias("male"), (F.col("response") == "yes").cast("double").alias("yes"),
        )
    )
    # every step of the fit reads the subjects again
    store = Warehouse(spark, job_folder(spark, "adjusted_response_odds", table_path(folder, "population_counts")))
    people = store.read("people", store.publish({"people": people}))
    sizes = people.groupBy("population").agg(
        F.count(F.lit(1)).alias("n"), F.sum("yes").cast("bigint").alias("yes"),
        F.array(F.avg("value"), F.stddev_pop("value"), F.avg("age"), F.stddev_pop("age")).alias("scales"),
    ).collect()
    fits = fit_response(people, {r["population"]: r["scales"] for r in sizes})
    rows = []
    for r in sizes:
        odds = [None] * 4
        if r["population"] in fits:
            b, error = fits[r["population"]]
            odds = [float(np.exp(x)) for x in (b, b - 1.96 * error, b + 1.96 * error)] + [math.erfc(abs(b / error) / math.sqrt(2))]
        rows.append((r["population"], r["n"], r["yes"], *odds))
    return spark.createDataFrame(
        rows, "population string, n_subjects bigint, responders bigint, odds_ratio double, ci_low double, ci_high double, p_value double"
    )
