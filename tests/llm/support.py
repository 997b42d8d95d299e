"""Small test corpora and pure-Python reference helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "123 456 ... !!!",
    "no break space\x1cis\x85no separator",
    "ÉCOLE İstanbul ΟΔΟΣ straße 中文 😀 é",
    "nul\0inside ^ and\x7fcontrol <|endoftext|> it's",
    "x" * 70_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    num_words,
    seed,
    syllables=("ka", "lo", "mi", "ten", "ra", "su", "bel", "don", "e", "vi"),
):
    """Generate `num_words` synthetic words, twelve per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(tokens[i : i + 12]) for i in range(0, num_words, 12))


def documents(spark, rows):
    """Create a documents DataFrame from tuples, or from texts using their index as `doc_id`."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    """Add columns that collide with operator output and temporary columns, plus edge-case columns."""
    column_names = """Score predicted lang_pred leaks license_matches size target taken copies rate n_words
        kept fingerprint component_id id key value row member code draw label content split payload
        place json calls _salt _pieces _fields _leaks _plan _measures _row _language dotted.name"""
    extra_columns = dict.fromkeys(column_names.split(), F.lit("mine"))
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})
