"""Small synthetic corpora for tests."""

import random
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
OTHER_SCHEMAS = {
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES_BY_LANG = {
    "aa": "ka to mi ra su ne ho yu ki ma ro ta".split(),
    "bb": "sch ung ein ber lich keit ver zu pf acht heit ge".split(),
    "cc": "пра во ни ко ста ли ме ду жи ча бы ры".split(),
}
WORDS_BY_LANG = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in SYLLABLES_BY_LANG.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12 345",
    "\0",
    "\u00a0\u2003",
    "a" * 3000,
]
EDGE_CASE_TEXTS.append("İSTANBUL ΟΔΟΣ e\u0301 😀 访客")


def prose(n_words, seed=0, lang="aa"):
    """Generate ``n_words`` random words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + sep
        for word, sep in zip(rng.choices(WORDS_BY_LANG[lang], k=n_words), separators)
    ).strip()


def make_documents_table(rows):
    """Build an Arrow table from (doc_id, text, lang, source) rows, deriving ``n_chars``."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_length],
        DOCUMENT_SCHEMA,
    )


def make_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(OTHER_SCHEMAS[name].names, row)) for row in rows], OTHER_SCHEMAS[name]
    )


def write_corpus(data_dir, **tables):
    """Write every corpus table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    pq.write_table(
        make_documents_table(tables.get("documents", [])),
        data_dir / "documents.parquet",
    )
    for name in OTHER_SCHEMAS:
        pq.write_table(
            make_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def numbered(spark, texts):
    """Build a documents DataFrame with a fixed language and source, using each text's index as its ``doc_id``."""
    return make_documents_df(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def column(df, name):
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]


def add_sentinel_columns(df, names):
    """Add columns holding their own names, to detect collisions with an operator's internal columns."""
    return df.withColumns({name: lit(name) for name in names.split()})


def assert_sentinel_columns_unchanged(df, names):
    assert df.select(*names.split()).distinct().collect() == [tuple(names.split())]


def run_sql(query, data_dir):
    """Run a DuckDB query over the documents table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(query).fetchall()
