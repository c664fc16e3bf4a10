"""A small test corpus with edge-case rows. All texts and URLs are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row words lines leader kept size rank tie ids start length score labels host path best count rate seed ticket "
    "fingerprint chunk body offset stratum distance x0 own copies n_words n_chars summary _draw _salt _key_hash a.b"
).split()

_SYLLABLES = "an ber ci dor el fa gun hi is jo ka lum mi nor op pra que ris sol tu ul ven wa xi yo zé".split()


def generate_text(seed, n_words=120):
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\u00a0",
    "one",
    "ONE two",
    "one  TWO",
    "a b c",
    "ab c",
    "a bc",
    "a a a a",
    "x y z x y z\nx y z\n\n \n \nx y z\r\nx y z",
    "É é İ \u212a 😀 中文 文本\u3000 end\u2003 \x00 \x1c <|endoftext|>  it's\n\n'll   ",
    "#1 *two* $3 50% a&b |x| <y>",
    "MIT-License; cc_by CC\nBY, the GNU General  Public License (apache license)",
    "submit license, mit licenses, mıt license, cc byé, M\u0130T License",
    "mit license " * 3000,
    "w" * 100_000,
    LONG_TEXT,
    LONG_TEXT.replace(" ", "  ", 5),
    LONG_TEXT[:-3] + "!!!",
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://a.example.net?x=/en/",
    "HTTPS://WWW.Example.NET/en/1#/de/",
    "http://example.net/EN/1",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://planet/",
    "http://example.com/de",
    "http://example.com/de/?u=http://example.org/fr/",
    "x://É.org/fr/\nline",
    "http://" + "a." * 5000 + "org/fr/" + "b/" * 5000,
]


def documents():
    """Return typical and edge-case document rows with unique IDs."""
    typical_texts = [generate_text(seed) for seed in range(60)]
    texts = [
        *typical_texts,
        *typical_texts[:5],
        *(text + " coda" for text in typical_texts[5:10]),
        *EDGE_CASE_TEXTS,
    ]
    langs = ["en", "de", None]
    sources = ["web", "web", "web", "books", "é", "Z", "", None]
    rows = [
        (3 * n - 7, text, langs[n % 3], sources[n % 8]) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        (2**62, "a tiny source", "en", "tiny"),
        (-(2**62), None, "en", "wordless"),
    ]


def table(schema, rows):
    """Build an Arrow table from tuples and append the conflicting columns. Tuples may omit trailing fields."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return arrow_table


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a multi-partition DataFrame from tuples, including the conflicting columns."""
    return spark.createDataFrame(table(schema, rows)).repartition(3)


def write_corpus(corpus_dir, docs=(), pages=(), labels=()):
    """Write the documents, pages and labels tables as Parquet and return the directory path."""
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("pages", PAGES_SCHEMA, pages),
        ("labels", LABELS_SCHEMA, labels),
    ):
        (corpus_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                table(schema, rows[part::2]),
                corpus_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(corpus_dir)


def run_sql(corpus_dir, sql):
    """Run a DuckDB query against a corpus directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, schema in ("documents", DOCUMENTS_SCHEMA), ("pages", PAGES_SCHEMA):
            connection.register(
                name,
                pq.read_table(f"{corpus_dir}/{name}.parquet", columns=schema.names),
            )
        return pa.table(connection.sql(sql))
