"""Responder comparisons and box statistics of cohort percentages.

All comparisons run through :func:`operators.ranktest.compare_groups`: a
histogram of distinct percentages per group, running sums over it and one
aggregate. Percentages carry two decimals, so a group's histogram never
exceeds 10,001 rows however large the cohort grows. The subject-level
comparison averages percentages per subject first, which makes the values
unbounded; it therefore cuts the running sums into buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, StudyConfig
from ..functions.rounding import round_half_even_scaled
from ..operators import boxplot as B
from ..operators import cohorts as C
from ..operators import frequencies as FQ
from ..operators.quantiles import exact_quantiles
from ..operators.ranktest import compare_groups
from ..operators.relabelling import relabelled_tests
from ..operators.shift import pairwise_shift
from ..sources.tables import read_store

def _cohort(spark: SparkSession, folder: str, cfg: StudyConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    return C.cohort_frequencies(read_store(spark, folder), cfg, extra)


def comparison_table(cohort: DataFrame, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """The responder comparison table of a cohort, one row per population.

    U and p are null when a group is empty or holds a missing percentage;
    U and p are rounded to 4 places and medians to 2 (half to even on the
    scaled double); ``significant`` compares the unrounded p.
    """
    stats = compare_groups(
        cohort, ["population"], "percentage", "response", cfg.first_group, cfg.second_group,
        missing="propagate",
    )
    return stats.select(
        "population",
        round_half_even_scaled(F.col("u"), 4).alias("statistic"),
        round_half_even_scaled(F.col("p_value"), 4).alias("p_value"),
        round_half_even_scaled(F.col("median1"), 2).alias("responders_median"),
        round_half_even_scaled(F.col("median2"), 2).alias("non_responders_median"),
        F.coalesce(F.col("p_value") < F.lit(cfg.alpha), F.lit(False)).alias("significant"),
    )


def response_statistics(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """U, p-value, both medians and significance per cohort population."""
    return comparison_table(_cohort(spark, folder, cfg), cfg)


def statistics_lookup(
    spark: SparkSession, folder: str, population: str = "cd4_t_cell", cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The comparison row of one population. All counts are read, as totals need them."""
    return response_statistics(spark, folder, cfg).filter(F.col("population") == population)


def mann_whitney(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Unrounded U and p per cohort population, missing percentages left out."""
    stats = compare_groups(
        _cohort(spark, folder, cfg), ["population"], "percentage", "response",
        cfg.first_group, cfg.second_group, medians=False,
    )
    return stats.select(
        "population", F.col("n1").alias("n_yes"), F.col("n2").alias("n_no"), "u", "p_value"
    )


def group_medians(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Median percentage per cohort population for each response group."""
    stats = compare_groups(
        _cohort(spark, folder, cfg), ["population"], "percentage", "response",
        cfg.first_group, cfg.second_group,
    )
    groups = F.array(
        F.struct(F.lit(cfg.first_group).alias("response"), F.col("n1").alias("n"), F.col("median1").alias("median")),
        F.struct(F.lit(cfg.second_group).alias("response"), F.col("n2").alias("n"), F.col("median2").alias("median")),
    )
    return stats.select("population", F.inline(groups)).select("population", "response", "n", "median")


def grouped_comparison(obs: DataFrame, keys: list[str], cfg: StudyConfig, medians: bool) -> DataFrame:
    """Responder comparison per key, missing percentages left out."""
    stats = compare_groups(
        obs, keys, "percentage", "response", cfg.first_group, cfg.second_group, medians=medians
    )
    cols = [*keys, F.col("n1").alias("n_yes"), F.col("n2").alias("n_no"), "u", "p_value"]
    if medians:
        cols += [F.col("median1").alias("yes_median"), F.col("median2").alias("no_median")]
    return stats.select(*cols)


def response_statistics_by_timepoint(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Responder comparison per timepoint and population."""
    obs = _cohort(spark, folder, cfg).filter(
        F.col("time_from_treatment_start").isNotNull() & F.col("percentage").isNotNull()
    )
    return grouped_comparison(obs, ["time_from_treatment_start", "population"], cfg, True)


def response_statistics_by_project(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Responder comparison per subject project and population."""
    obs = _cohort(spark, folder, cfg, ("project",)).filter(F.col("percentage").isNotNull())
    return grouped_comparison(obs, ["project", "population"], cfg, True)


def cohort_statistics_grid(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Responder comparison for every condition, treatment and sample type."""
    store = read_store(spark, folder)
    obs = FQ.relative_frequencies(
        store,
        F.col("sample_type").isNotNull(),
        F.col("condition").isNotNull() & F.col("treatment").isNotNull(),
    ).filter(F.col("percentage").isNotNull())
    return grouped_comparison(obs, ["condition", "treatment", "sample_type", "population"], cfg, False)


def treatment_arm_comparison(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY,
    arms: tuple[str, str] = ("miraclib", "phauximab"),
) -> DataFrame:
    """Compare two treatment arms among the cohort's condition and sample type."""
    store = read_store(spark, folder)
    obs = FQ.relative_frequencies(
        store,
        C.cohort_sample_filter(cfg),
        (F.col("condition") == cfg.condition) & F.col("treatment").isin(*arms),
    ).filter(F.col("percentage").isNotNull())
    stats = compare_groups(obs, ["population"], "percentage", "treatment", arms[0], arms[1])
    return stats.select(
        "population",
        F.col("n1").alias(f"n_{arms[0]}"), F.col("n2").alias(f"n_{arms[1]}"),
        "u", "p_value",
        F.col("median1").alias(f"{arms[0]}_median"), F.col("median2").alias(f"{arms[1]}_median"),
    )


def subject_level_statistics(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Responder comparison on one value per subject: the mean of its cohort
    percentages per population.

    Hundredths are summed as integers and divided once, so equal means tie
    exactly and unequal ones stay apart. Their number
    grows with the subjects, so the running sums are bucketed by whole
    percent.
    """
    cohort = _cohort(spark, folder, cfg).filter(F.col("percentage").isNotNull())
    hundredths = F.round(F.col("percentage") * 100).cast("bigint")
    per_subject = cohort.groupBy("population", "subject", "response").agg(
        (F.sum(hundredths) / F.count("percentage") / 100).alias("value")
    )
    stats = compare_groups(
        per_subject, ["population"], "value", "response", cfg.first_group, cfg.second_group,
        medians=False, bucket=F.floor(F.col("value")),
    )
    return stats.select(
        "population", F.col("n1").alias("n_yes"), F.col("n2").alias("n_no"), "u", "p_value"
    )


def _box_observations(spark: SparkSession, folder: str, cfg: StudyConfig) -> DataFrame:
    return _cohort(spark, folder, cfg).filter(
        F.col("percentage").isNotNull() & F.col("response").isin(cfg.first_group, cfg.second_group)
    )


def box_statistics(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """n, quartiles and whiskers of cohort percentages per population and response."""
    return B.box_statistics(_box_observations(spark, folder, cfg), ["population", "response"], "percentage")


def box_outliers(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Cohort observations beyond the whiskers of their population and response."""
    obs = _box_observations(spark, folder, cfg)
    boxes = B.box_statistics(obs, ["population", "response"], "percentage")
    out = B.box_outliers(obs, boxes, ["population", "response"], "percentage")
    return out.select("population", "response", "sample", "percentage")


def approx_percentage_quartiles(
    spark: SparkSession, folder: str, accuracy: int = 10000, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Approximate quartiles per population and response with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size quantile summary per group and
    merges summaries map-side; with ``accuracy`` 10,000 the rank error is at
    most n/10,000, and each returned value is one of the group's values.
    """
    obs = _box_observations(spark, folder, cfg)
    q = F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy)
    return obs.groupBy("population", "response").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "population", "response", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def permutation_p_values(
    spark: SparkSession, folder: str, permutations: int = 20000, seed: int = 0,
    cfg: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Permutation p-value of the difference in median percentage between
    responders and non-responders, per population with both groups present."""
    from ..operators.permutation import permutation_counts
    from ..operators.ranktest import value_histogram

    cohort = _cohort(spark, folder, cfg).filter(F.col("percentage").isNotNull())
    hist = value_histogram(cohort, ["population"], "percentage", "response", cfg.first_group, cfg.second_group)
    hist = hist.filter((F.col("a") + F.col("b")) > 0)
    stats = compare_groups(
        cohort, ["population"], "percentage", "response", cfg.first_group, cfg.second_group
    ).filter((F.col("n1") > 0) & (F.col("n2") > 0))
    counts = permutation_counts(hist, ["population"], "percentage", 100, permutations, seed=seed)
    return stats.join(counts, "population").select(
        "population",
        F.col("n1").alias("n_yes"),
        F.col("n2").alias("n_no"),
        (F.col("median1") - F.col("median2")).alias("median_difference"),
        (F.col("hits") / F.col("draws")).alias("p_value"),
    )


def mixed_effects_response_model(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Responder effect on each population's percentage with a random
    intercept per subject, fitted by REML from per-subject sums."""
    from ..operators.mixed_model import cell_statistics, random_intercept_effect

    obs = _box_observations(spark, folder, cfg)
    cells = cell_statistics(obs, ["population"], "subject", F.col("response") == cfg.first_group, "percentage")
    return random_intercept_effect(cells, ["population"])


def population_shift_by_arm(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY,
    arms: tuple[str, str] = ("miraclib", "phauximab"),
) -> DataFrame:
    """Change of each population's percentage from the subject's baseline,
    compared between two treatment arms per later timepoint (rank test).

    Baseline: the mean of the subject's non-null day-0 percentages of the
    same sample type. Changes are one division of whole numbers, so equal changes tie; they
    are not bounded to a fixed set of values, so the running sums of the
    rank test are bucketed by whole percent.
    """
    store = read_store(spark, folder)
    freq = FQ.relative_frequencies(
        store, C.cohort_sample_filter(cfg),
        (F.col("condition") == cfg.condition) & F.col("treatment").isin(*arms),
    ).filter(F.col("percentage").isNotNull() & F.col("time_from_treatment_start").isNotNull())
    pct = F.round(F.col("percentage") * 100).cast("bigint")  # hundredths
    per_subject = Window.partitionBy("subject", "sample_type", "population")
    at_start = F.when(F.col("time_from_treatment_start") == cfg.baseline_time, pct)
    total, number = F.sum(at_start).over(per_subject), F.count(at_start).over(per_subject)
    change = F.try_divide(pct * number - total, number) / 100
    changes = (
        freq.select("subject", "sample_type", "population", "treatment", "time_from_treatment_start",
                    change.alias("change"))
        .filter((F.col("time_from_treatment_start") > cfg.baseline_time) & F.col("change").isNotNull())
    )
    stats = compare_groups(
        changes, ["time_from_treatment_start", "population"], "change", "treatment", arms[0], arms[1],
        bucket=F.floor(F.col("change")),
    )
    return stats.select(
        "time_from_treatment_start", "population",
        F.col("n1").alias(f"n_{arms[0]}"), F.col("n2").alias(f"n_{arms[1]}"), "u", "p_value",
        F.col("median1").cast("double").alias(f"{arms[0]}_median_change"),
        F.col("median2").cast("double").alias(f"{arms[1]}_median_change"),
    )


def population_share_correlations(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Pearson correlation of two populations' shares across cohort samples,
    per response group and population pair.

    Shares are pivoted to one row per sample (a grouped aggregate over
    ``sample`` with the population list given up front); ``corr`` is a
    partial aggregate, so a large group is combined map-side. Samples missing
    either share are left out of that pair.
    """
    pops = list(cfg.populations)
    cohort = _cohort(spark, folder, cfg).filter(F.col("response").isin(cfg.first_group, cfg.second_group))
    wide = cohort.groupBy("sample", "response").pivot("population", pops).agg(F.first("percentage"))
    pairs = [(a, b) for i, a in enumerate(pops) for b in pops[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r__{a}__{b}"),
            F.count_if(both).alias(f"n__{a}__{b}"),
        ]
    per_group = wide.groupBy("response").agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(a).alias("population_a"), F.lit(b).alias("population_b"),
            F.col(f"n__{a}__{b}").alias("n"), F.col(f"r__{a}__{b}").alias("correlation"),
        )
        for a, b in pairs
    ])
    return per_group.select("response", F.inline(entries))


def baseline_balance_by_arm(
    spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY,
    arms: tuple[str, str] = ("miraclib", "phauximab"),
) -> DataFrame:
    """Age and sex balance of baseline subjects (the cohort's condition and
    sample type, day 0) between two treatment arms.

    One row per characteristic: ``age`` (mean age of subjects with an age)
    and ``sex=<value>`` (share of that value among subjects with a sex), with
    each arm's subjects and value and the standardised difference (difference
    over the root mean of the two sample variances). Subjects count once
    whatever their number of baseline samples.
    """
    store = read_store(spark, folder)
    baseline = FQ.sample_attributes(
        store, C.baseline_sample_filter(cfg),
        (F.col("condition") == cfg.condition) & F.col("treatment").isin(*arms),
    ).select("subject", "treatment", "age", "sex").distinct()
    first, second = (F.col("treatment") == arms[0]), (F.col("treatment") == arms[1])

    age = baseline.agg(
        F.lit("age").alias("characteristic"),
        F.count(F.when(first, F.col("age"))).alias("n1"),
        F.avg(F.when(first, F.col("age"))).alias("m1"),
        F.var_samp(F.when(first, F.col("age"))).alias("v1"),
        F.count(F.when(second, F.col("age"))).alias("n2"),
        F.avg(F.when(second, F.col("age"))).alias("m2"),
        F.var_samp(F.when(second, F.col("age"))).alias("v2"),
    )
    per_sex = baseline.filter(F.col("sex").isNotNull()).groupBy("sex").agg(
        F.count_if(first).alias("k1"), F.count_if(second).alias("k2")
    )
    # one row per sex value: the arm totals are a window over this tiny table
    everyone = Window.partitionBy()
    n1, n2 = F.sum("k1").over(everyone), F.sum("k2").over(everyone)
    shares = per_sex.select(
        F.concat(F.lit("sex="), F.col("sex")).alias("characteristic"),
        n1.alias("n1"), (F.col("k1") / n1).alias("m1"),
        n2.alias("n2"), (F.col("k2") / n2).alias("m2"),
    ).select(
        "characteristic", "n1", "m1",
        F.when(F.col("n1") > 1, F.col("m1") * (1 - F.col("m1")) * F.col("n1") / (F.col("n1") - 1)).alias("v1"),
        "n2", "m2",
        F.when(F.col("n2") > 1, F.col("m2") * (1 - F.col("m2")) * F.col("n2") / (F.col("n2") - 1)).alias("v2"),
    )
    rows = age.unionByName(shares)
    pooled = F.sqrt((F.col("v1") + F.col("v2")) / 2.0)
    return rows.select(
        "characteristic",
        F.col("n1").cast("bigint").alias(f"n_{arms[0]}"), F.col("m1").alias(f"mean_{arms[0]}"),
        F.col("n2").cast("bigint").alias(f"n_{arms[1]}"), F.col("m2").alias(f"mean_{arms[1]}"),
        F.when(pooled > 0, (F.col("m1") - F.col("m2")) / pooled).alias("standardised_difference"),
    )


def response_boxplots(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """The numbers of one figure per cohort population: a title and its boxes, responders first.

    Each box has its size, quartiles and whiskers, and the distinct values beyond
    them. All comparisons are made on whole hundredths.
    """
    cohort = _cohort(spark, folder, cfg).select("population", "response", F.round(F.col("percentage") * 100).cast("long").alias("v"))
    shown = cohort.where(F.col("response").isin(cfg.first_group, cfg.second_group))
    keys = ["population", "response"]
    # quartiles times 8, fences and values times 16
    boxes = exact_quantiles(shown, keys, "v", {"a": (1, 4), "b": (2, 4), "c": (3, 4)})
    boxes = boxes.withColumn("low", 5 * F.col("a") - 3 * F.col("c")).withColumn("high", 5 * F.col("c") - 3 * F.col("a"))
    value, inside = F.col("v") * 16, (F.col("v") * 16).between(F.col("low"), F.col("high"))
    ends = (
        shown.where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.lit(1)).join(boxes, keys)
        .groupBy(*keys, "n", "a", "b", "c")
        .agg(
            F.least(2 * F.col("a"), F.min(F.when(inside, value))).alias("bottom"),
            F.greatest(2 * F.col("c"), F.max(F.when(inside, value))).alias("top"),
            # at most 10,001 levels
            F.sort_array(F.collect_list(F.when(~inside, F.col("v")))).alias("beyond"),
        )
    )
    box = F.struct(
        "response", "n",
        (F.col("a") / 800).alias("q1"), (F.col("b") / 800).alias("median"), (F.col("c") / 800).alias("q3"),
        (F.col("bottom") / 1600).alias("lower_whisker"), (F.col("top") / 1600).alias("upper_whisker"),
        F.transform(F.filter("beyond", lambda v: (v * 16 < F.col("bottom")) | (v * 16 > F.col("top"))), lambda v: v / 100).alias("outliers"),
    )
    place = F.array_position(F.array(F.lit(cfg.first_group), F.lit(cfg.second_group)), F.col("response"))
    listed = ends.groupBy("population").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), box.alias("box"))))["box"].alias("boxes"))
    title = F.concat(F.lit("Responders vs Non-Responders ("), F.col("population"), F.lit(")"))
    return cohort.select("population").distinct().join(listed, "population", "left").select(
        "population", title.alias("title"), F.coalesce("boxes", F.array()).alias("boxes")
    )


def counts_outside_normal_range(spark: SparkSession, folder: str, controls: str = "healthy") -> DataFrame:
    """Patients' counts outside the middle 95 % of the controls' counts, for review.

    The range is exact and its own for each population and sample type.
    """
    store = read_store(spark, folder)
    attributes = FQ.sample_attributes(store).select("sample", "subject", "sample_type", "condition")
    counts = store.counts.where(F.col("count").isNotNull()).join(attributes, "sample")
    keys = ["population", "sample_type"]
    limits = exact_quantiles(counts.where(F.col("condition") == controls), keys, "count", {"low": (1, 40), "high": (39, 40)})
    limits = limits.select(*keys, (F.col("low") / 80).alias("low"), (F.col("high") / 80).alias("high"))
    patients = counts.where(F.col("condition").isNull() | (F.col("condition") != controls))
    return (
        patients.join(limits, keys)
        .where((F.col("count") < F.col("low")) | (F.col("count") > F.col("high")))
        .select("sample", "population", "subject", "sample_type", "count", "low", "high")
    )


def responder_difference_size(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """How far responders' percentages lie above non-responders' (median difference), with a 95 % interval."""
    shown = _box_observations(spark, folder, cfg)
    levels = shown.groupBy("population", F.round(F.col("percentage") * 100).cast("long").alias("v")).agg(
        F.count_if(F.col("response") == cfg.first_group).alias("a"), F.count_if(F.col("response") == cfg.second_group).alias("b")
    )
    found = pairwise_shift(levels, "population")
    scaled = [(F.col(name) / 200).alias(name) for name in ("shift", "ci_low", "ci_high")]
    return found.select("population", F.col("n_a").alias("n_yes"), F.col("n_b").alias("n_no"), *scaled)


def corrected_p_values(
    spark: SparkSession, folder: str, relabellings: int = 20000, seed: int = 0, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Responder comparison of subjects' mean percentages, corrected for testing several populations.

    Whole subjects are relabelled for all populations at once. The corrected p-value
    is the share of relabellings whose largest statistic reaches the observed one.
    """
    cohort = _cohort(spark, folder, cfg).where(F.col("response").isin(cfg.first_group, cfg.second_group))
    hundredths = F.round(F.col("percentage") * 100).cast("bigint")
    means = cohort.groupBy("population", "subject", (F.col("response") == cfg.first_group).alias("responder")).agg(
        (F.try_divide(F.sum(hundredths), F.count("percentage")) / 100).alias("value")
    )
    tests = relabelled_tests(means, "subject", "population", "value", "responder", cfg.populations, relabellings, seed)
    return tests.withColumnsRenamed({"measure": "population", "n1": "n_yes", "n2": "n_no"})
