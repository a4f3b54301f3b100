"""Helpers and small test corpora. All texts, ids and URLs in these tests are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from catalytics.llm.corpus import TABLE_SCHEMAS
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt count size spans kept words doc rest found docs copies bytes n_tokens n_pre_tokens rank "
    "score stream draw weight host site fingerprint"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed, num_words, letters="abcdefghijklmnopqrstuvwxyz", word_sizes=(3, 7)
):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(*word_sizes)))
        for _ in range(num_words)
    )


def make_doc(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def documents(spark, rows):
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, TABLE_SCHEMAS["documents"]).repartition(3)
    )


def deduplicate_documents(rows):
    """Keep the row whose text sorts first (bytewise, nulls last) for each non-null ``doc_id``."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["text"] is None, (row["text"] or "").encode())
    )
    rows_by_id = {
        row["doc_id"]: row for row in reversed(sorted_rows) if row["doc_id"] is not None
    }
    return [rows_by_id[doc_id] for doc_id in sorted(rows_by_id)]


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_sequences_match_docs(sequences, docs, tokenizer, max_length):
    """Assert that the sequences contain every document chunk once and otherwise only padding."""
    expected, actual = Counter(), Counter()
    for row in docs:
        ids = tuple(tokenizer.encode(row["text"]).tolist())
        expected.update(
            (row["doc_id"], ids[offset:][:max_length])
            for offset in range(0, len(ids), max_length)
        )
    for row in sequences:
        ids, end = row["input_ids"], row["n_tokens"]
        assert ids[end:] == [tokenizer.end_of_text] * (row["capacity"] - end)
        chunks = (
            tuple(ids[start:stop]) for start, stop in pairwise([*row["positions"], end])
        )
        actual.update(zip(row["doc_ids"], chunks))
    assert actual == expected


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


EDGE_CASE_DOCS = [
    make_doc(-(2**63), random_text(0, 70)),
    make_doc(2**63 - 1, random_text(0, 70), None, None),
    make_doc(1, None),
    make_doc(2, "", "de", ""),
    make_doc(3, " \t\r\n\x0b\x0c "),
    make_doc(4, "one"),
    make_doc(5, "ONE  Two"),
    make_doc(6, "É\xa0é İ ß\u2003😀 \x00 \x1c <|endoftext|> 漢字 " * 12, "zh", "漢"),
    make_doc(7, "a" * 700),
    make_doc(
        8, "go on and " * 60 + "\n \n \nsame line\nsame line\r\nsame line\n#*$%&|<>"
    ),
    make_doc(9, random_text(1, 30_000), source=None),
    make_doc(10, "12 345 -- 6.7"),
    make_doc(11, random_text(2, 80)),
    make_doc(11, random_text(2, 80)),
    make_doc(12, random_text(3, 80)),
    make_doc(12, random_text(4, 80)),
    make_doc(None, random_text(5, 80)),
    make_doc(None, None, None, None),
]
