"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import generate_text

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "decoded": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_data_folder(data_dir, **tables: list[tuple]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_text(1001, 60)
    item = generate_text(1002, 30)
    long_text = generate_text(1003, 20_000)
    clean = {n: generate_text(n, 100) for n in range(60)} | {
        60: long_text,
        61: passage,
        62: None,
        None: generate_text(1004, 50),
    }
    # "grobnik" is a synthetic insult. The last ten documents containing it are unlabelled.
    toxic = {
        n: " grobnik ".join(generate_text(10 * n + part, 25) for part in range(4))
        for n in range(200, 240)
    }
    injected = [
        (100, clean[0]),
        (101, f"{long_text} more"),
        (102, f"{generate_text(102, 70)} {item}"),
        (103, ""),
        (1, clean[1]),
    ]
    injected += [(104, f"{generate_text(104, 70)}|{passage}|{generate_text(105, 70)}")]
    documents = [
        (n, text, len(text or ""), "own")
        for n, text in [*clean.items(), *toxic.items(), *injected]
    ]
    labels = [(n, 0) for n in range(50)] + [(n, 1) for n in range(200, 230)]
    data_dir = write_data_folder(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item)]
    )
    result = corpus_pipeline.run(spark, data_dir)

    assert result.columns == [
        *TABLE_SCHEMAS["documents"],
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
    rows = result.collect()
    assert len(rows) == len(clean) + 1
    assert {row.doc_id: row.text for row in rows} == clean | {
        104: f"{generate_text(104, 70)}||{generate_text(105, 70)}"
    }
    for row in rows:
        assert row.round_trip and len(row.token_ids) == 4 * row.n_tokens
        assert (row.n_chars, row.decoded) == (len(row.text or ""), "own")


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).isEmpty()
