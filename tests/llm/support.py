"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from playmart.session import settings
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÉCOLE école İstanbul ǅ ß 😀     \x1c \x85 \x00 end",
    "﻿漢字かな。次の文！\r\nline\r\nline\n\n",
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "text_hash found found_doc_id found_text_hash count kind start end rule kept original n_words "
    "fingerprint root seed seeds tokens digest first length content segment version time "
    "listed_url is_full response_hash redacted a.b"
).split() + ["two words"]


def documents(spark, texts, ids=None):
    return make_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged."""
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randrange(3, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def table(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", _executed_plan(df)))


def has_shuffle(df) -> bool:
    return bool(re.search(r"\bExchange", _executed_plan(df)))


def disable_broadcast(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.playmart.broadcastBytes": "0",
    }
    return settings(spark, limits)
