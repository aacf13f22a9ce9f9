"""Five-stage pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. Near-duplicate
removal runs before repeated passages are stripped, since stripping them would make duplicates
look different. See ``formcast.llm.stages`` for details of each stage.
"""

from pyspark.sql import DataFrame, SparkSession

from formcast.llm import stages

STAGES = [
    ("quality_rules", stages.drop_poor_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, STAGES, sf_dir)
