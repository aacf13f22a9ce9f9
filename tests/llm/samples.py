"""A small synthetic corpus with known duplicates and edge cases."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from tests.helpers import make_df

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One two three",
    "one  two\tthree\n",
    "\n\nlines\n\n\n with  gaps \r\nlines\nlines\r\n no break  em 　 x  ",
    "Ünï çödé İstanbul ΣΑΣ é . 漢字かな 🙂🙂 <|endoftext|> it's ,. 'S \x00nul \x1c\x85 x.\n\ny",
    "a" * 3000,
    "ha " * 400,
    "é" * 350,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        syllables = rng.choices("an ber co dé el fu gi ho ist ju ka lö".split(), k=4)
        word = "".join(syllables[: rng.choice((1, 2, 3, 3, 4))])
        return word.capitalize() if rng.random() < 0.1 else word

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_synthetic_texts() -> dict[int, str | None]:
    """Generate texts keyed by document ID.

    Includes unique texts, exact and near duplicates, shared passages, a very long text and
    edge cases.
    """
    rng = random.Random(5)
    originals = [generate_text(rng, rng.randint(20, 260)) for _ in range(50)]
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 160_000)
    texts = [
        *originals,
        *originals[:3] * 2,
        *(
            apply_random_edits(rng, text, rng.randint(1, 6))
            for text in originals[2:16] * 2
        ),
        *(
            f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}"
            for n in range(0, 31, 2)
        ),
        passage.replace(" ", "\n "),
        f"{(repeated_passage := generate_text(rng, 45))} between {repeated_passage}",
        long_text,
        long_text[-900:],
        *EDGE_CASE_TEXTS,
        "one",
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 1000), len(texts) - 2)]
    return dict(zip(ids, texts, strict=True))


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return make_df(spark, schema, rows)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def make_thue_morse_pair(separator: str) -> tuple[str, str]:
    """Return the Thue-Morse sequence and its complement.

    The two collide under any polynomial hash modulo 2**64.
    """
    return tuple(
        separator.join(alphabet[n.bit_count() % 2] for n in range(1024))
        for alphabet in ("ab", "ba")
    )
