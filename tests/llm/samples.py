"""Helpers for building small test corpora. All text, including the insults, is synthetic."""

import random
from itertools import product

from pyspark.sql.functions import lit

from tests.support import make_df

VOCABULARY = [
    "".join(parts) for parts in product("bdfklmnprst", "aeiou", "lmnrs", "aeiou")
]
INSULTS = ["dolt", "oaf", "lout", "twit", "clod", "boor"]

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "text_key words score label name level part place node group count kept row rank n_rows shard "
    "start size key host path tokens item_id _salt _key _document docs listed"
).split()


def generate_prose(seed, n_words=80, vocabulary=VOCABULARY):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=n_words)
    return (
        "".join(rng.choice(vocabulary) + sep for sep in separators).rstrip(" ,.\n")
        + "."
    )


def generate_toxic_text(seed, n_words=120):
    """Generate prose in which about one word in 25 is an insult."""
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split(" ")
    for position in range(0, len(words), 25):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def edited(text, *positions):
    """Replace the words at the given positions with words that occur nowhere else."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{'x'.join(map(str, positions))}"
    return " ".join(words)


def documents(spark, rows):
    return make_df(spark, list(rows), "doc_id long, text string")


def labels(spark, rows):
    return make_df(spark, list(rows), "doc_id long, label int")


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "odd.name"], lit("extra")))


def collect_rows(spark, data_dir, table_name="documents", columns=("doc_id", "text")):
    return (
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        .select(*columns)
        .collect()
    )


LONG_TEXT = generate_prose("long", 60_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (904, LONG_TEXT),
    *[(905, generate_prose("repeated"))] * 2,
    (None, generate_prose("nameless")),
]
