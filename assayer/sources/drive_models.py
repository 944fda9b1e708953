"""Catalogue of drive models and the class counts used to calibrate their failure classifiers."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at, when

from assayer.functions.columns import ColumnOrName, as_column
from assayer.functions.probability import calibrate, is_probability
from assayer.sources.tables import read_table

MAX_DRIVE_MODELS = 1_000


class ClassCounts(NamedTuple):
    """Record and failure counts for a drive model, in its full history and after undersampling."""

    pop: int
    pos: int
    sample_pop: int
    sample_pos: int

    @property
    def true_rate(self) -> float:
        """The failure rate in the full history."""
        return self.pos / self.pop

    @property
    def sample_rate(self) -> float:
        """The failure rate in the classifier's training data."""
        return self.sample_pos / self.sample_pop


# Built-in calibration presets: class counts for two common drive models.
PRESETS = {
    "ST4000DM000": ClassCounts(pop=1985684, pos=404, sample_pop=808, sample_pos=404),
    "ST12000NM0007": ClassCounts(
        pop=16321688, pos=1616, sample_pop=3232, sample_pos=1616
    ),
}


class DriveModels:
    """A catalogue of drive models, ordered by priority for matching against file paths.

    The catalogue is size-limited and does not grow with the data, so lookups use literal
    expressions instead of joins on a low-cardinality key.
    """

    def __init__(self, models: Iterable[tuple[str, ClassCounts]]) -> None:
        self.by_name = dict(models)
        if len(self.by_name) > MAX_DRIVE_MODELS:
            raise ValueError(
                f"a catalogue holds at most {MAX_DRIVE_MODELS} drive models"
            )
        for name, counts in self.by_name.items():
            if not (
                0 < counts.pos < counts.pop
                and 0 < counts.sample_pos < counts.sample_pop
            ):
                raise ValueError(
                    f"drive model {name} needs both failed and sound records"
                )

    @classmethod
    def presets(cls) -> "DriveModels":
        """Create a catalogue from the built-in presets."""
        return cls(PRESETS.items())

    @classmethod
    def from_table(cls, drive_models: DataFrame) -> "DriveModels":
        """Load the catalogue from a DataFrame with the ``drive_models`` schema."""
        rows = drive_models.orderBy("match_order").take(MAX_DRIVE_MODELS + 1)
        return cls(
            (
                row["drive_model"],
                ClassCounts(*(row[field] for field in ClassCounts._fields)),
            )
            for row in rows
        )

    def is_listed(self) -> Column:
        """Return whether ``drive_model`` exactly matches a catalogue entry. Never null."""
        model = col("drive_model")
        return model.isNotNull() & model.isin(list(self.by_name))

    def named_in(self, path: ColumnOrName) -> Column:
        """Return the first model whose name occurs in the path (case-sensitive), or null."""
        path = as_column(path)
        matches = [when(path.contains(name), name) for name in self.by_name]
        return coalesce(*matches, lit(None).cast("string"))

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add the class counts for each row's ``drive_model``, or nulls for unknown models."""
        counts_json = json.dumps(
            {name: counts._asdict() for name, counts in self.by_name.items()}
        )
        fields = ", ".join(f"{field}: bigint" for field in ClassCounts._fields)
        counts_by_model = from_json(lit(counts_json), f"map<string, struct<{fields}>>")
        enriched_df = df.withColumn(
            "_counts", try_element_at(counts_by_model, "drive_model")
        )
        return enriched_df.select(*df.columns, "_counts.*")

    def with_probability(self, disks: DataFrame) -> DataFrame:
        """Add the calibrated ``score`` as ``probability``; null if the score or model is invalid."""
        calibrated = when(
            is_probability("score"), calibrate("score", *ClassCounts._fields)
        )
        return self.with_counts(disks).select(
            *disks.columns, calibrated.alias("probability")
        )


def read_drive_models(spark: SparkSession, data_dir: str) -> DriveModels:
    """Load the catalogue from the ``drive_models`` table."""
    return DriveModels.from_table(read_table(spark, data_dir, "drive_models"))
