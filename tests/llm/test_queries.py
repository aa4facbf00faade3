"""End-to-end tests for the LLM queries and the corpus pipeline."""

import base64
import hashlib

import duckdb
import pytest

import corpus_pipeline
from loadbay.llm import queries
from loadbay.plain_sql import plain_sql
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_bpe import make_tiktoken_encoding, load_ranks


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        sorted(
            collect_rows(
                queries.read_table(spark, small_dir, "documents").select(
                    "doc_id", "text"
                )
            )
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.substring_dedup,
        queries.top_k_search,
        queries.lexical_search,
    ],
)
def test_query_matches_sql(spark, small_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'"
        )
    assert_matches_sql(query(spark, small_dir), connection, plain_sql(query.__name__))


def test_warc_round_trip_preserves_all_pages(spark, small_dir):
    pages = collect_rows(
        queries.read_table(spark, small_dir, "pages").select("page_id", "html")
    )
    payloads = {page_id: (html or "").encode() for page_id, html in sorted(pages)}
    max_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.warc_round_trip(spark, small_dir), expected)


def test_identical_texts_share_fingerprint_and_component(spark, small_dir, texts):
    rows = queries.simhash_dedup(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and {
        len(row.fingerprint) for row in rows
    } == {16}
    assert len(
        {(texts[row.doc_id], row.fingerprint, row.component_id) for row in rows}
    ) == len(set(texts.values()))


def test_bpe_round_trip_matches_tiktoken_with_one_arrow_eval(spark, small_dir, texts):
    encode = make_tiktoken_encoding(load_ranks(queries.VOCABULARY_FILE)).encode_ordinary
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text))).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    round_trip_df = queries.bpe_round_trip(spark, small_dir)
    assert_same_rows(round_trip_df, expected)
    tokens_df = corpus_pipeline.tokenize(
        spark, queries.read_table(spark, small_dir, "documents"), small_dir
    )
    for df in (round_trip_df, tokens_df):
        assert (
            df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
            == 1
        )


def test_suffix_array_dedup_keeps_first_occurrence_of_long_substrings(
    spark, small_dir, texts
):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        data, removed = text.encode(), set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                removed.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        deduped = bytes(byte for i, byte in enumerate(data) if i not in removed)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(i - 1 not in removed for i in removed),
                sha256(deduped),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("query", [queries.mix_sources, queries.licence_scan])
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert (
        result_df.count() == queries.read_table(spark, small_dir, "documents").count()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_pipeline_drops_low_quality_documents_and_tokens_round_trip(spark, small_dir):
    tokens_df = corpus_pipeline.run(spark, small_dir)
    assert (
        tokens_df.count() > 0
        and tokens_df.where("NOT round_trips OR n_tokens = 0").count() == 0
    )
    low_quality_df = queries.read_table(spark, small_dir, "labels").where("quality = 0")
    assert tokens_df.join(low_quality_df, "doc_id").count() == 0


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    clean = [
        (i, generate_text(i, 200_000 if i == 29 else 1500), f"source {i % 3}")
        for i in range(30)
    ]
    # Synthetic spam, some of it unlabelled, and duplicates of the first documents.
    spam = [(100 + i, f"BUY!! NOW!! W{i}!! " * 40, "source 0") for i in range(10)]
    duplicates = [
        (200, clean[0][1].replace(" ", "\n"), None),
        (201, clean[1][1].upper(), "source 1"),
        clean[2],
    ]
    edge_cases = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()] + [
        (None, generate_text(99, 50), "source 2")
    ]
    labels = [(row[0], 1) for row in clean + duplicates + edge_cases] + [
        (row[0], 0) for row in spam[:7]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    df, ids_by_stage = documents(spark, clean + spam + duplicates + edge_cases), []
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        assert df.columns == columns
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(df.select("doc_id"))])

    def select_ids(rows, exclude=()):
        return [(row[0],) for row in rows if row[0] not in exclude]

    assert_same_rows(zip(ids_by_stage[0]), select_ids(clean + duplicates + edge_cases))
    assert_same_rows(
        zip(ids_by_stage[1]),
        select_ids(clean + duplicates + edge_cases, {2, 200, 1001, 1003}) + [(2,)],
    )
    assert_same_rows(
        zip(ids_by_stage[2]), select_ids(clean + edge_cases, {1001, 1002, 1003})
    )
    assert len(ids_by_stage[3]) > len(set(ids_by_stage[3])) and set(
        ids_by_stage[3]
    ) < set(ids_by_stage[2])
    tokens_df = corpus_pipeline.tokenize(spark, df, str(tmp_path))
    assert_same_rows(
        tokens_df.select("doc_id", "round_trips"),
        [(doc_id, True) for doc_id in ids_by_stage[3]],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, small_dir, stage):
    assert stage(spark, documents(spark, []), small_dir).count() == 0
