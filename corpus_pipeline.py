"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last return complete document rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import chosen_path, exact_dedup, mixing, packing, toxicity
from skytally.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, training_labels
from skytally.sources.tables import read_table
from skytally.sources.workspace import ScratchFolder, materialize, new_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is classified as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the highest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return chosen_path.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Texts without words are dropped."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 1,024-token sequences."""
    return packing.build_packing_layout(docs, END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each is materialized in the shared folder; only the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchFolder(spark, "corpus") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(
            last_stage(spark, docs, sf_dir), new_work_path(spark, last_name)
        )
