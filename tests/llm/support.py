"""Helpers for building small test corpora. All generated text is synthetic."""

import random

from pyspark.sql import functions as F

from flowguard.runtime import local_frame

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key first kept keep_id group_size ids size bucket block hash content score lang_pred n_tokens n_shingles "
    "component_id set_id label shard slot number rank draw start length offset position id piece words grade _ __ "
    "rate salt anchor count held_out keep n_bytes law row.text odd`name"
).split()

# Tokenizer edge cases: contractions, whitespace runs, special tokens and unusual Unicode characters.
_FRAGMENTS = (
    *"' 's 're 'll s r e l v t I the ing aaaa 1 42 ! ... . , é É ß İ Σ 字 😀 ٣ ² <|endoftext|> <|startoftext|>".split(),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "\N{LINE SEPARATOR}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{DEVANAGARI LETTER QA}",
    ),
    *("\N{BYTE ORDER MARK}", "\U0001e4d0", "\U00031350", "\U0010ffff"),
)


def make_edge_case_texts(count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(16))) for _ in range(count)]


def make_text(
    num_words,
    seed,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "po",
        "vin",
        "da",
        "e",
        "gor",
        "ny",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with null IDs and texts, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, make_text(30, 1)),
        (None, None),
        (4, make_text(40, 2)),
        (4, make_text(40, 2)),
        (4, make_text(9, 3)),
        (-5, make_text(400_000, 4)),
        (6, "x" * 20_000),
    ]


def documents(spark, rows, partitions=3):
    return local_frame(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
