"""The stored tables of a study folder as plain Python rows, looked up by key."""

from __future__ import annotations

import os
from dataclasses import dataclass

import pyarrow.parquet as pq


@dataclass(frozen=True)
class Observation:
    """One stored count with its sample's and subject's attributes."""

    sample: dict
    subject: dict
    population: str
    count: int | None
    total: int | None

    @property
    def hundredths(self) -> int | None:
        """The share of the sample's total in hundredths of a percent, half up."""
        if self.count is None or not self.total:
            return None
        whole, rest = divmod(self.count * 10_000, self.total)
        return whole + (2 * rest >= self.total)

    @property
    def percentage(self) -> float | None:
        return None if self.hundredths is None else self.hundredths / 100

    @property
    def in_cohort(self) -> bool:
        wanted = ("melanoma", "miraclib", "PBMC")
        return (self.subject["condition"], self.subject["treatment"], self.sample["sample_type"]) == wanted


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def observations(folder: str) -> list[Observation]:
    subjects = {r["subject"]: r for r in table(folder, "enrolled_subjects")}
    samples = {r["sample"]: r for r in table(folder, "collected_samples")}
    counts = table(folder, "population_counts")
    totals: dict[str, int | None] = {}
    for r in counts:
        if r["count"] is not None:
            totals[r["sample"]] = totals.get(r["sample"], 0) + r["count"]
    return [
        Observation(samples[r["sample"]], subjects[samples[r["sample"]]["subject"]], r["population"], r["count"], totals.get(r["sample"]))
        for r in counts
        if r["sample"] in samples and samples[r["sample"]]["subject"] in subjects
    ]
