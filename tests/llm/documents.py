"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "an er th in on re ed nd ha at en es of or nt ea ti to it st é ñ".split()
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    id row count key hash _hash words lines dropped kept spans ids n_tokens start end payload digest bucket group
    n_links class_id ranges a.b `c`
""".split()


def generate_text(seed, num_words):
    """Generate random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(" " * 15 + "\n")
        for _ in range(num_words)
    )
    return "".join(words)


def make_documents_df(spark, rows, clashing=False):
    """Build a two-partition documents DataFrame from a dict or from (ID, text) pairs."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    columns = [
        pa.array([pair[i] for pair in pairs], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    ]
    docs = spark.createDataFrame(
        pa.table(columns, names=["doc_id", "text"])
    ).repartition(2)
    return with_clashing_columns(docs) if clashing else docs


def with_clashing_columns(df):
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (-(2**63), generate_text(1, 60)),
    (-4, None),
    (0, ""),
    (1, " \t\r\n\x0b\x0c "),
    (2, "x"),
    (3, generate_text(1, 60)),
    (3, generate_text(1, 60)),
    (5, "aaa " + generate_text(2, 40)),
    (5, "zzz " + generate_text(3, 40)),
    (5, None),
    (None, generate_text(1, 60)),
    (None, None),
    (7, generate_text(4, 60_000)),
    (8, "a" * 3000),
    (
        9,
        "ΟΔΟΣ İstanbul ǅ J̌ é K 漢字 😀\x00\x1c\x85\xa0 it's I'LL 12½ <|endoftext|>x <|ENDOFTEXT|> Größe.!",
    ),
    (2**63 - 1, generate_text(1, 60)),
]
# EDGE_CASE_ROWS deduplicated by non-null ID, for operators that require one text per ID.
EDGE_CASE_TEXTS = {
    key: max(text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id == key)
    for key, _ in EDGE_CASE_ROWS
    if key is not None
}
