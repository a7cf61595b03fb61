"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four return ``documents`` rows and
preserve any extra columns; the last returns each chunk's token ids and position in a sequence.
All columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sirenlake.llm import exact_dedup, jaccard_join, packing, queries
from sirenlake.llm.quality_rules import QualityRules
from sirenlake.llm.tables import load
from sirenlake.session import create_cluster_session, create_local_session
from sirenlake.sources import lake, storage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return QualityRules().apply(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Also removes fully duplicated rows."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights."""
    return queries.build_default_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. A document sampled twice contributes each chunk twice."""
    return packing.pack(queries.checksummed_pieces(docs))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    never recomputes an earlier stage. Temporary files are deleted as soon as their stage finishes.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{storage.create_work_dir(spark, name)}/rows"
        with storage.scratch():
            docs = lake.save(stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for one Parquet row per sequence")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    args = parser.parse_args()
    spark = create_local_session(args.local) if args.local else create_cluster_session()
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
