"""Study vocabulary, table schemas and the default study configuration.

Everything here is a constant: column lists, the five measured cell
populations, the tokens that site files use for a missing value and the
parameters of the study cohort. Operators take these as defaults and accept
overrides, so the same code runs for another cohort or another panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five cell populations measured for every sample, in panel order.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The fifteen columns of a wide count file, in their documented order.
WIDE_COLUMNS: tuple[str, ...] = (
    "project", "subject", "condition", "age", "sex", "treatment", "response",
    "sample", "sample_type", "time_from_treatment_start",
    "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte",
)

SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment", "response")
SAMPLE_ATTRIBUTES: tuple[str, ...] = ("subject", "sample_type", "time_from_treatment_start")
INTEGER_WIDE_COLUMNS: tuple[str, ...] = ("age", "time_from_treatment_start") + POPULATIONS
IDENTIFIER_COLUMNS: tuple[str, ...] = ("project", "subject", "sample")
MANDATORY_COLUMNS: tuple[str, ...] = ("project", "subject", "sample", "sample_type")
RESPONSES: tuple[str, ...] = ("yes", "no")

# Text that site CSV files write for a missing value. Lower-case "none" is a
# treatment arm, not a missing value, so it is deliberately absent.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "NULL", "NaN", "None", "n/a", "nan", "null", "#N/A", "<NA>",
)

# Landing columns that precede the wide layout in the delivery table.
LANDING_COLUMNS: tuple[str, ...] = ("delivery_id", "batch_file", "received_at", "collected_at")

SUBJECTS_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType(), False),
    T.StructField("project", T.StringType(), False),
    T.StructField("condition", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("response", T.StringType()),
])

SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType(), False),
    T.StructField("subject", T.StringType(), False),
    T.StructField("sample_type", T.StringType(), False),
    T.StructField("time_from_treatment_start", T.LongType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType(), False),
    T.StructField("population", T.StringType(), False),
    T.StructField("count", T.LongType()),
])

PROJECTS_SCHEMA = T.StructType([T.StructField("project", T.StringType(), False)])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("project", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("sample", T.StringType()),
    T.StructField("sample_type", T.StringType()),
    T.StructField("time_from_treatment_start", T.LongType()),
] + [T.StructField(p, T.LongType()) for p in POPULATIONS])


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the study cohort and of the responder comparison.

    The defaults describe the study the pipeline was built for: melanoma
    subjects on miraclib, PBMC samples, responders ('yes') compared with
    non-responders ('no') at a 5% significance level.
    """

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"
    baseline_time: int = 0
    first_group: str = "yes"
    second_group: str = "no"
    alpha: float = 0.05
    populations: tuple[str, ...] = POPULATIONS


DEFAULT_STUDY = StudyConfig()
