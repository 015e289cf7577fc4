"""Private reverse lookup from published pseudonyms to reps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.functions.labels import Pseudonymizer


def build_pseudonym_directory(
    reps: DataFrame, pseudonymizer: Pseudonymizer = Pseudonymizer()
) -> DataFrame:
    """Map each rep to a pseudonym and flag collisions, which merge reps in the published output.

    Distinct ids are uniformly distributed over 16 million pseudonyms, so the window partitions are
    not skewed.
    """
    pseudonym_window = Window.partitionBy("rep")
    n_sharing = F.count("*").over(pseudonym_window)
    return reps.select(
        "rep_id", "rep_name", pseudonymizer.of("rep_id").alias("rep")
    ).withColumns(
        {
            "n_sharing": n_sharing,
            "collides": n_sharing > 1,
            "lowest_rep_id": F.min("rep_id").over(pseudonym_window),
        }
    )
