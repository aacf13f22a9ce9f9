"""What every operator and stage makes of nulls, repeated rows, stray columns and empty tables."""

import random

import pytest
from pyspark.sql.functions import create_map, lit

from formcast.llm import queries, stages
from formcast.llm.corpus import read_table
from formcast.session import run_concurrently
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import generate_text

QUERIES = [
    queries.quality_verdicts,
    queries.stored_tokens,
    queries.benchmark_overlap,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.token_counts,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.license_matches,
    queries.near_duplicates,
    queries.simhash_components,
]
STAGES = [
    stages.drop_poor_quality,
    stages.drop_near_duplicates,
    stages.cut_repeated_passages,
    stages.drop_contaminated,
    stages.pack_sequences,
]
CONFLICTING_COLUMNS = (
    "bucket component_id fingerprint id piece"
    " block class_id clean count cuts digest held_out ids kept key labels length license lines"
    " n_bytes n_words offset quality rank row salt score spans start stratum stretches toxic votes"
).split()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same documents, once tidy and once among rows and columns that must not count."""
    generator = random.Random(6)
    root = tmp_path_factory.mktemp("odd")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    tidy = [(i, "z " + generate_text(generator, 80), "en", "web", 5) for i in range(3)]
    tidy += [
        (3, tidy[0][1], None, None, None),
        (4, None, None, None, None),
        (5, "", "", "", 0),
    ]
    strays = [tidy[1], tidy[4], (2, "a lesser text", "de", "", 1), (None, *tidy[2][1:])]
    clashing = dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("a"), lit(1)))
    tables = {
        "tidy": make_df(spark, schema, tidy),
        "messy": make_df(spark, schema, strays + tidy).withColumns(clashing),
        "empty": make_df(spark, schema, []),
    }
    labels = make_df(
        spark, "doc_id bigint, quality int, toxic int, text string", [(0, 1, None, "")]
    )
    items = [(1, tidy[1][1], 0), (None, None, 0)]
    benchmark = make_df(spark, "item_id bigint, text string, doc_id int", items)
    for name, documents in tables.items():
        inputs = {
            "documents": documents.coalesce(2),
            "labels": labels,
            "benchmark": benchmark,
        }
        for table, rows in inputs.items():
            rows.filter(lit(name != "empty")).write.parquet(
                f"{root}/{name}/{table}.parquet"
            )
    return {name: f"{root}/{name}" for name in tables}


@pytest.mark.parametrize("job", QUERIES + STAGES, ids=lambda job: job.__name__)
def test_strays_change_nothing_and_an_empty_table_gives_no_rows(spark, folders, job):
    def result(name):
        docs = [read_table(spark, folders[name], "documents")] if job in STAGES else []
        return job(spark, *docs, folders[name]).toArrow()

    tidy, messy, empty = run_concurrently(spark, result, ("tidy", "messy", "empty"))
    assert job in STAGES or set(tidy["doc_id"].to_pylist()) == set(range(6))
    assert_same_rows(messy, tidy)
    assert_same_rows(empty, tidy.slice(0, 0))
