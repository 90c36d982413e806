"""Small test corpora. All text is synthetic, including the malformed and toxic examples."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f",
    "a",
    "A b",
    "12 3.5 -- !!",
    "  two  spaces   and a tail  ",
    "line\n\n line\r\nline\n\n",
    "it's we're I'LL 'tis ''s x'd'm've '",
    "no break  wide　　x \x85y \x1c\x1f​",
    "ΟΔΟΣ İstanbul Straße é ́ ǅ",
    "日本語のテキスト 🏠👩‍👩‍👧 \U00011f04\U0001e4d0! \U00010d4a! \U000e0080",
    "a<|endoftext|>b !<|endoftext|>! <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <|end",
    "oftext|>s \x00 � ▁ ▁▁x▁ <0x41>",
    " " * 70 + "x" * 300 + "-" * 99,
]

# All output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"_spare _spare_ row rank count digest label node size start length group found".split(),
    *"score spans toxic ambiguous kept_text n_words n_removed ids col pos a.b".split(),
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta vé ro di pu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def with_repeats() -> dict[int, str | None]:
    """Build a shuffled corpus with duplicated content.

    Includes exact and near duplicates, a frequent passage, periodic texts and one very long text.
    """
    base = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        base.replace(" ", "\n  ", 40),
        *(apply_random_edits(base, seed, 3) for seed in range(8)),
        *(
            f"{generate_text(n, n % 7)} {passage} {generate_text(n + 99, n % 31)}"
            for n in range(10, 40)
        ),
        *(base[start : start + size] for start in (0, 17) for size in (99, 100, 101)),
        *(" ".join(passage.split()[3 : 3 + size]) for size in (19, 20, 21)),
        *(
            "a" * 101,
            "b" * 100,
            "c" * 9_000,
            "é" * 51,
            "xy " * 3_000,
            "z " * 21,
            "q " * 20,
        ),
        f"{generate_text(3, 7)} " * 40,
        f"{generate_text(4, 30_000)} {passage} {generate_text(4, 2_500)}",
    ]
    random.Random(0).shuffle(texts)
    return {7 * i - 100: text for i, text in enumerate(texts)}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a DataFrame from ``texts`` and ``extra_rows``, with a column per conflicting name."""
    df = create_df(spark, "doc_id bigint, text string", [*texts.items(), *extra_rows])
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_invalid_id_rows(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return rows with null or duplicate IDs, which document comparison operators must ignore."""
    doc_id, text = max(texts.items(), key=lambda row: row[1] or "")
    return [(None, text), (doc_id, text), (doc_id, None), (doc_id, "")]
