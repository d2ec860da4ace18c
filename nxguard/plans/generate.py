"""Generate labelled lab traffic from the name corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nxguard.operators.synth import generate_training_set as generate
from nxguard.sources.store import TableStore
from nxguard.sources.tables import NAME_LIST, read_table

# Lab setup: victim domains of the random-subdomain flood, spoofed
# amplification sources, and ordinary domains listed as victims.
LAB_VICTIMS = ["velmorra", "quistanh", "oxbrell"]
LAB_AMP_ADDRESSES = ["198.51.100.84", "198.51.100.85", "198.51.100.86"]
LAB_LISTED = ["hexovar", "lintrum"]
LAB_SEED = 20240320


def generate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hour of labelled traffic from the corpus, stored and returned."""
    rows = generate(
        spark, read_table(spark, data_dir, NAME_LIST), LAB_VICTIMS, LAB_AMP_ADDRESSES, LAB_LISTED, seed=LAB_SEED
    )
    return TableStore.for_dataset(spark, data_dir).replace(rows, "generated_training_set")
